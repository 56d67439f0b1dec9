-- The product dimension without its surrogate key.
-- uses: confirmed_products
SELECT
    stock_code,
    description,
    unit_price,
    ingestion_date AS valid_from,
    lead(ingestion_date) OVER (PARTITION BY stock_code ORDER BY ingestion_date) - 1 AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM confirmed_products
    WINDOW w AS (PARTITION BY stock_code ORDER BY ingestion_date)
    QUALIFY description IS DISTINCT FROM lag(description) OVER w
        OR unit_price IS DISTINCT FROM lag(unit_price) OVER w
)
