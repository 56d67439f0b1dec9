-- uses: staged_products
SELECT stage, stock_code, description, unit_price, ingestion_date
FROM staged_products
WHERE stage <> 'usable' AND stock_code IS NOT NULL
QUALIFY count(DISTINCT price) OVER (PARTITION BY stage, ingestion_date, stock_code) = 2
