-- uses: typed_products
SELECT
    ingestion_date,
    stock_code,
    count(*) AS row_count,
    count(DISTINCT description) AS description_count,
    count(DISTINCT price) AS price_count
FROM typed_products
GROUP BY ALL
HAVING row_count > 1
