-- The ten tables after a build on the delivered files.
-- uses: new_clean_products, new_clean_orders
-- uses: new_dim_customer, new_dim_product, new_dim_date, new_priced_lines
SELECT
    'bronze' AS layer, 'customers' AS table_name, count(*) AS row_count,
    NULL::BIGINT AS current_rows, NULL::BIGINT AS net_quantity, NULL::DOUBLE AS total_revenue
FROM ingest_customers
UNION ALL SELECT 'bronze', 'products', count(*), NULL, NULL, NULL FROM ingest_products
UNION ALL SELECT 'bronze', 'orders', count(*), NULL, NULL, NULL FROM ingest_orders
UNION ALL SELECT 'silver', 'customers', count(*), NULL, NULL, NULL FROM ingest_customers
UNION ALL SELECT 'silver', 'products', count(*), NULL, NULL, NULL FROM new_clean_products
UNION ALL SELECT 'silver', 'orders', count(*), NULL, sum(quantity)::BIGINT, NULL
FROM new_clean_orders
UNION ALL SELECT 'gold', 'dim_customer', count(*), count(*) FILTER (is_current), NULL, NULL
FROM new_dim_customer
UNION ALL SELECT 'gold', 'dim_product', count(*), count(*) FILTER (is_current), NULL, NULL
FROM new_dim_product
UNION ALL SELECT 'gold', 'dim_date', count(*), NULL, NULL, NULL FROM new_dim_date
UNION ALL SELECT 'gold', 'fact_orders', count(*), NULL, sum(quantity)::BIGINT, sum(revenue)
FROM new_priced_lines
