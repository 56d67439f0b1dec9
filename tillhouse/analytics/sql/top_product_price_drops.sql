-- For the default run date.
-- uses: dim_product
SELECT
    later.stock_code,
    later.description,
    earlier.unit_price AS previous_unit_price,
    later.unit_price,
    earlier.unit_price - later.unit_price AS price_drop,
    later.valid_from
FROM dim_product earlier
JOIN dim_product later
    ON later.stock_code = earlier.stock_code AND later.valid_from = earlier.valid_to + 1
WHERE price_drop > 0 AND strftime(later.valid_from, '%Y-%m') = '2024-02'
ORDER BY price_drop DESC, later.stock_code, later.valid_from
LIMIT 3
