-- uses: clean_customers
SELECT
    customer_id, ingestion_date, country,
    count(*) AS row_count,
    count(*) OVER (PARTITION BY customer_id, ingestion_date) AS country_count
FROM clean_customers
WHERE customer_id IS NOT NULL
GROUP BY customer_id, ingestion_date, country
QUALIFY country_count > 1
