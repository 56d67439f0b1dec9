-- uses: typed_orders
SELECT * EXCLUDE (raw), starts_with(invoice_no, 'C') AS is_cancellation
FROM typed_orders
QUALIFY row_number() OVER (
    PARTITION BY invoice_no, stock_code, quantity, invoice_date, customer_id
    ORDER BY ingestion_date, ingestion_hour
) = 1
