-- uses: customer_versions
SELECT as_of_date, country, count(*) AS customer_count
FROM (SELECT DISTINCT ingestion_date AS as_of_date FROM bronze_customers)
JOIN customer_versions ON as_of_date BETWEEN valid_from AND coalesce(valid_to, 'infinity'::DATE)
GROUP BY ALL
