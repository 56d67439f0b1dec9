-- uses: price_strategies
WITH dates (feed, ingestion_date) AS (
    SELECT 'products', ingestion_date FROM bronze_products
    UNION
    SELECT 'customers', ingestion_date FROM bronze_customers
), ambiguous (feed, ingestion_date, key) AS (
    SELECT 'products', ingestion_date, upper(trim(stock_code, ' ')) FROM price_strategies
    UNION
    SELECT 'customers', ingestion_date, customer_id
    FROM bronze_customers
    GROUP BY ingestion_date, customer_id
    HAVING count(DISTINCT country) > 1
), order_rows (feed, key, hit) AS (
    SELECT 'products', upper(trim(stock_code, ' ')), 1 FROM bronze_orders
    UNION ALL
    SELECT 'customers', customer_id, 1 FROM bronze_orders
)
SELECT
    feed,
    ingestion_date,
    count(DISTINCT key) AS ambiguous_keys,
    count(hit) AS affected_lines,
    (SELECT count(*) FROM bronze_orders) AS total_lines,
    100 * count(hit) / (SELECT nullif(count(*), 0) FROM bronze_orders) AS affected_percent
FROM dates
LEFT JOIN ambiguous USING (feed, ingestion_date)
LEFT JOIN order_rows USING (feed, key)
GROUP BY feed, ingestion_date
