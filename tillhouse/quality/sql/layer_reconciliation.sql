-- uses: customer_versions, dim_product, priced_lines
WITH parts (feed, ingestion_date, part) AS (
    SELECT 'customers', ingestion_date, 'bronze' FROM bronze_customers
    UNION ALL SELECT 'products', ingestion_date, 'bronze' FROM bronze_products
    UNION ALL SELECT 'orders', ingestion_date, 'bronze' FROM bronze_orders
    UNION ALL SELECT 'customers', ingestion_date, 'silver' FROM clean_customers
    UNION ALL SELECT 'products', ingestion_date, 'silver' FROM clean_products
    UNION ALL SELECT 'orders', ingestion_date, 'silver' FROM clean_orders
    UNION ALL SELECT 'customers', ingestion_date, 'excluded'
    FROM clean_customers ANTI JOIN confirmed_customers USING (customer_id, ingestion_date)
    UNION ALL SELECT 'products', ingestion_date, 'excluded'
    FROM clean_products ANTI JOIN confirmed_products USING (stock_code, ingestion_date)
    UNION ALL SELECT 'orders', ingestion_date, 'excluded'
    FROM clean_orders ANTI JOIN dim_product USING (stock_code)
    UNION ALL SELECT 'customers', valid_from, 'gold' FROM customer_versions
    UNION ALL SELECT 'products', valid_from, 'gold' FROM dim_product
    UNION ALL SELECT 'orders', ingestion_date, 'gold' FROM priced_lines
), counts AS (
    SELECT
        feed,
        ingestion_date,
        count(*) FILTER (part = 'bronze') AS bronze_rows,
        count(*) FILTER (part = 'silver') AS silver_rows,
        count(*) FILTER (part = 'excluded') AS excluded_rows,
        count(*) FILTER (part = 'gold') AS gold_rows
    FROM parts
    GROUP BY ALL
)
SELECT
    feed,
    ingestion_date,
    bronze_rows,
    bronze_rows - silver_rows AS removed_rows,
    silver_rows,
    excluded_rows,
    silver_rows - excluded_rows - gold_rows AS absorbed_rows,
    gold_rows
FROM counts
