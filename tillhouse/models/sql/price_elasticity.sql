-- uses: historical_lines
SELECT
    stock_code,
    count(*) AS line_count,
    count(DISTINCT unit_price) AS price_count,
    round(regr_slope(ln(quantity), ln(unit_price)), 8) + 0 AS elasticity,
    round(regr_intercept(ln(quantity), ln(unit_price)), 8) + 0 AS intercept
FROM historical_lines
WHERE quantity > 0 AND NOT is_cancellation AND unit_price > 0
GROUP BY stock_code
HAVING price_count > 1
