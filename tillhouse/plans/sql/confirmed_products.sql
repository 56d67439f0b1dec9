-- The product snapshots that hold exactly one description and price.
-- uses: clean_products
SELECT *
FROM (SELECT DISTINCT * FROM clean_products WHERE stock_code IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY stock_code, ingestion_date) = 1
