SELECT key_column, key_value, count(*) AS line_count
FROM (
    SELECT 'customer_key' AS key_column, customer_key AS key_value
    FROM archive_fact_orders ANTI JOIN archive_dim_customer USING (customer_key)
    UNION ALL
    SELECT 'product_key', product_key
    FROM archive_fact_orders ANTI JOIN archive_dim_product USING (product_key)
    UNION ALL
    SELECT 'date_key', date_key
    FROM archive_fact_orders ANTI JOIN archive_dim_date USING (date_key)
    WHERE date_key IS NOT NULL
)
GROUP BY ALL
