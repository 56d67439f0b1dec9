SELECT
    feed,
    ingestion_date,
    count(*) AS row_count,
    count(DISTINCT [key]) AS distinct_keys,
    count(*) - count(key) AS null_keys,
    count(DISTINCT key) = count(*) AS is_unique
FROM (
    SELECT 'customers' AS feed, ingestion_date, customer_id AS key FROM bronze_customers
    UNION ALL SELECT 'products', ingestion_date, stock_code FROM bronze_products
    UNION ALL SELECT 'orders', ingestion_date, invoice_no FROM bronze_orders
)
GROUP BY feed, ingestion_date
