-- The rows of both archived type 2 dimensions that have a business key.
SELECT *
FROM (
    SELECT 'customer' AS dimension, customer_id AS business_key, valid_from, valid_to, is_current
    FROM archive_dim_customer
    UNION ALL
    SELECT 'product', stock_code, valid_from, valid_to, is_current FROM archive_dim_product
)
WHERE business_key IS NOT NULL
