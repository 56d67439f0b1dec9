-- uses: checked_orders, checked_products, customer_country_conflicts, product_state_conflicts
WITH products AS (
    SELECT
        *,
        NOT blank_description AND NOT operational_description AND EXISTS (
            FROM product_state_conflicts c
            WHERE c.stock_code = upper(trim(p.stock_code, ' '))
                AND c.ingestion_date = p.ingestion_date
        ) AS conflict
    FROM checked_products p
), customers AS (
    SELECT
        ingestion_date,
        coalesce(trim(customer_id, ' '), '') = '' AS blank_customer_id,
        EXISTS (
            FROM customer_country_conflicts c
            WHERE c.customer_id = trim(b.customer_id, ' ') AND c.ingestion_date = b.ingestion_date
        ) AS conflict
    FROM bronze_customers b
), verdicts AS (
    SELECT 'orders' AS feed, ingestion_date, rule_name, failed
    FROM checked_orders UNPIVOT (failed FOR rule_name IN (
        blank_invoice_no, blank_stock_code, bad_quantity, bad_invoice_date
    ))
    UNION ALL
    SELECT 'products', ingestion_date, rule_name, failed
    FROM products UNPIVOT (failed FOR rule_name IN (
        blank_stock_code, bad_price, blank_description, operational_description, conflict
    ))
    UNION ALL
    SELECT 'customers', ingestion_date, rule_name, failed
    FROM customers UNPIVOT (failed FOR rule_name IN (blank_customer_id, conflict))
)
SELECT
    feed, ingestion_date, rule_name,
    count(*) AS checked_rows,
    count(*) FILTER (failed) AS failed_rows,
    failed_rows / checked_rows AS failed_share
FROM verdicts
GROUP BY feed, ingestion_date, rule_name
