-- uses: typed_orders
SELECT
    invoice_no, stock_code, quantity, invoice_date, customer_id,
    count(*) AS copy_count,
    count(DISTINCT (ingestion_date, ingestion_hour)) AS load_count,
    count(DISTINCT raw) AS spelling_count,
    min(ingestion_date) AS first_ingestion_date,
    max(ingestion_date) AS last_ingestion_date
FROM typed_orders
GROUP BY ALL
HAVING copy_count > 1
