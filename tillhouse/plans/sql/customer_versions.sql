-- uses: confirmed_customers
SELECT
    customer_id,
    country,
    ingestion_date AS valid_from,
    lead(ingestion_date) OVER (PARTITION BY customer_id ORDER BY ingestion_date) - 1 AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM confirmed_customers
    WINDOW w AS (PARTITION BY customer_id ORDER BY ingestion_date)
    QUALIFY row_number() OVER w = 1 OR country IS DISTINCT FROM lag(country) OVER w
)
