-- uses: clean_products
SELECT
    stock_code, ingestion_date, description, unit_price,
    count(*) AS row_count,
    count(*) OVER (PARTITION BY stock_code, ingestion_date) AS state_count
FROM clean_products
WHERE stock_code IS NOT NULL
GROUP BY stock_code, ingestion_date, description, unit_price
QUALIFY state_count > 1
