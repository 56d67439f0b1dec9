-- The sizes of the silver partitions, and whether each lies in the range that was cleaned anew.
-- uses: clean_customers, clean_products, clean_orders
SELECT feed, ingestion_date, ingestion_hour, count(*) AS row_count,
    ingestion_date >= DATE '2024-02-15' AS processed
FROM (
    SELECT 'orders' AS feed, ingestion_date, ingestion_hour FROM clean_orders
    UNION ALL SELECT 'customers', ingestion_date, NULL FROM clean_customers
    UNION ALL SELECT 'products', ingestion_date, NULL FROM clean_products
)
GROUP BY ALL
