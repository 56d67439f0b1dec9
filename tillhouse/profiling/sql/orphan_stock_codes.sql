SELECT
    *,
    NOT coalesce(
        normalised_code IN (SELECT upper(trim(stock_code, ' ')) FROM bronze_products), false
    ) AS still_orphan
FROM (
    SELECT stock_code, upper(trim(stock_code, ' ')) AS normalised_code, count(*) AS line_count
    FROM bronze_orders ANTI JOIN bronze_products USING (stock_code)
    GROUP BY stock_code
)
