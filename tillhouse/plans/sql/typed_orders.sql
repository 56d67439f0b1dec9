-- Every raw order row with its cleaned values. The raw ones are kept in the struct "raw".
SELECT
    trim(invoice_no, ' ') AS invoice_no,
    upper(trim(stock_code, ' ')) AS stock_code,
    try_cast(regexp_extract(quantity, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER)
        AS quantity,
    CASE
        WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
            AND invoice_date NOT LIKE '%/0000 %'
        THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
    END AS invoice_date,
    trim(customer_id, ' ') AS customer_id,
    ingestion_date,
    ingestion_hour,
    struct_pack(o.invoice_no, o.stock_code, o.quantity, o.invoice_date, o.customer_id) AS raw
FROM bronze_orders o
