-- uses: confirmed_customers, confirmed_products
WITH members AS (
    SELECT
        'customer' AS dimension,
        customer_id AS business_key,
        max(ingestion_date) AS last_confirmed,
        (SELECT max(ingestion_date) FROM bronze_customers) AS latest
    FROM confirmed_customers
    GROUP BY customer_id
    UNION ALL
    SELECT
        'product', stock_code, max(ingestion_date),
        (SELECT max(ingestion_date) FROM bronze_products)
    FROM confirmed_products
    GROUP BY stock_code
), sightings (dimension, business_key, latest, reason) AS (
    SELECT 'customer', customer_id, ingestion_date, 'conflicting' FROM clean_customers
    UNION
    SELECT 'product', stock_code, ingestion_date, 'conflicting' FROM clean_products
)
SELECT
    dimension, business_key, last_confirmed,
    (latest - last_confirmed)::INTEGER AS days_stale,
    coalesce(reason, 'absent') AS reason
FROM members LEFT JOIN sightings USING (dimension, business_key, latest)
WHERE last_confirmed < latest
