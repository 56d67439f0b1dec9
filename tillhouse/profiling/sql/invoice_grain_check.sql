SELECT
    invoice_no,
    stock_code,
    count(*) AS row_count,
    count(DISTINCT (quantity, invoice_date, customer_id)) AS distinct_lines,
    distinct_lines > 1 AS repeated_after_dedupe
FROM bronze_orders
GROUP BY invoice_no, stock_code
HAVING row_count > 1
