-- uses: delivered_orders
SELECT * FROM bronze_orders ANTI JOIN delivered_orders USING (ingestion_date, ingestion_hour)
UNION ALL
SELECT * EXCLUDE (file_id) FROM delivered_orders
