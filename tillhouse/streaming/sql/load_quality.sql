-- uses: checked_orders, clean_orders
WITH loads AS (
    SELECT
        ingestion_date,
        ingestion_hour,
        count(*) AS row_count,
        count(*) FILTER (blank_invoice_no OR blank_stock_code OR bad_quantity OR bad_invoice_date)
            AS failed_rows,
        count(*) - count(customer_id) AS no_customer_rows
    FROM checked_orders
    GROUP BY ALL
), firsts AS (
    SELECT ingestion_date, ingestion_hour, count(*) AS lines FROM clean_orders GROUP BY ALL
)
SELECT loads.*, coalesce(lines, 0) AS new_lines, row_count - new_lines AS duplicate_rows
FROM loads LEFT JOIN firsts USING (ingestion_date, ingestion_hour)
