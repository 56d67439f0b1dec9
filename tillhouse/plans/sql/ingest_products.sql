-- uses: delivered_rows
SELECT stock_code, description, unit_price, ingestion_date
FROM bronze_products
WHERE ingestion_date NOT IN (SELECT ingestion_date FROM delivered_rows WHERE feed = 'products')
UNION ALL
SELECT fields[1], fields[2], fields[3], ingestion_date FROM delivered_rows WHERE feed = 'products'
