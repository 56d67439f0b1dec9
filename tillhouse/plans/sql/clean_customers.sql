SELECT trim(customer_id, ' ') AS customer_id, trim(country, ' ') AS country, ingestion_date
FROM bronze_customers
