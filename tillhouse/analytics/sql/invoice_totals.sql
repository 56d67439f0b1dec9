-- uses: clean_orders, dim_product
SELECT
    invoice_no,
    min(invoice_date) AS invoice_date,
    count(*) AS line_count,
    count(*) FILTER (p.stock_code IS NULL) AS excluded_lines,
    count(p.stock_code) FILTER (quantity * unit_price IS NULL) AS unvalued_lines,
    round(sum(quantity * unit_price), 6) AS net_revenue,
    excluded_lines = 0 AND unvalued_lines = 0 AS is_complete
FROM clean_orders o
LEFT JOIN dim_product p ON p.stock_code = o.stock_code AND p.is_current
WHERE invoice_no <> ''
GROUP BY invoice_no
