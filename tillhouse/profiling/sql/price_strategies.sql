-- uses: staged_products
SELECT
    ingestion_date,
    stock_code,
    min(price) AS min_price,
    max(price) AS max_price,
    avg(price) AS avg_price,
    count(DISTINCT price) AS price_count
FROM staged_products
WHERE stage = 'usable'
GROUP BY ALL
HAVING price_count > 1
