-- uses: typed_products
SELECT
    ingestion_date,
    stock_code,
    count(DISTINCT price) AS distinct_prices,
    min(price) AS min_price,
    max(price) AS max_price,
    max(price) - min(price) AS price_range
FROM typed_products
GROUP BY ALL
HAVING distinct_prices > 1
