-- uses: delivered_rows
SELECT customer_id, country, ingestion_date
FROM bronze_customers
WHERE ingestion_date NOT IN (SELECT ingestion_date FROM delivered_rows WHERE feed = 'customers')
UNION ALL
SELECT fields[1], fields[2], ingestion_date FROM delivered_rows WHERE feed = 'customers'
