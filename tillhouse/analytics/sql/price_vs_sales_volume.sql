-- Without the product's surrogate key.
-- uses: priced_lines
SELECT stock_code, avg(unit_price) AS avg_unit_price, sum(quantity)::BIGINT AS sales_volume
FROM priced_lines
GROUP BY stock_code
