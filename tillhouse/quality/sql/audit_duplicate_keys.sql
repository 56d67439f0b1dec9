SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM (
    SELECT 'archive_fact_orders' AS table_name, order_key AS key_value, t::VARCHAR AS content
    FROM archive_fact_orders t
    UNION ALL SELECT 'archive_dim_customer', customer_key, t::VARCHAR FROM archive_dim_customer t
    UNION ALL SELECT 'archive_dim_product', product_key, t::VARCHAR FROM archive_dim_product t
    UNION ALL SELECT 'archive_dim_date', date_key, t::VARCHAR FROM archive_dim_date t
)
GROUP BY table_name, key_value
HAVING row_count > 1 OR key_value IS NULL
