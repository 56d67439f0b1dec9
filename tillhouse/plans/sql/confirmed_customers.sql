-- The customer snapshots that hold exactly one country.
-- uses: clean_customers
SELECT *
FROM (SELECT DISTINCT * FROM clean_customers WHERE customer_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY customer_id, ingestion_date) = 1
