-- uses: delivered_rows
SELECT
    fields[1] AS invoice_no,
    fields[2] AS stock_code,
    fields[3] AS quantity,
    fields[4] AS invoice_date,
    fields[5] AS customer_id,
    ingestion_date,
    ingestion_hour,
    file_id
FROM delivered_rows
WHERE feed = 'orders'
