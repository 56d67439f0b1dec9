-- uses: priced_lines, dim_product
WITH both_prices AS (
    SELECT
        o.*,
        p.unit_price AS old_price,
        o.quantity * p.unit_price AS old_revenue,
        o.revenue IS NOT NULL AND p.unit_price IS NOT NULL AS comparable
    FROM priced_lines o
    LEFT JOIN dim_product p ON p.stock_code = o.stock_code
        AND o.invoice_date::DATE BETWEEN p.valid_from AND coalesce(p.valid_to, 'infinity'::DATE)
)
SELECT
    stock_code,
    count(*) AS line_count,
    count(*) FILTER (comparable) AS comparable_lines,
    count(*) FILTER (comparable AND unit_price <> old_price) AS repriced_lines,
    round(coalesce(sum(revenue) FILTER (comparable), 0), 6) AS current_revenue,
    round(coalesce(sum(old_revenue) FILTER (comparable), 0), 6) AS historical_revenue,
    round(coalesce(sum(revenue - old_revenue) FILTER (comparable), 0), 6) AS overstatement
FROM both_prices
GROUP BY stock_code
