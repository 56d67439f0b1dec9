-- The customer dimension without its surrogate key.
-- uses: customer_versions
SELECT * FROM customer_versions
UNION ALL
SELECT NULL, 'Unknown', NULL, NULL, true
