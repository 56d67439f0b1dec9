SELECT ingestion_date, customer_id, count(*) AS row_count, count(DISTINCT country) AS country_count
FROM bronze_customers
GROUP BY ALL
HAVING row_count > 1
