-- uses: cased_products
SELECT stock_code, description, unit_price, ingestion_date
FROM cased_products
WHERE stock_code IS NOT NULL AND any_non_upper AND NOT any_upper
