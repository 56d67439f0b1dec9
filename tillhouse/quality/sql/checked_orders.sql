-- uses: typed_orders
SELECT
    unnest(raw),
    ingestion_date,
    ingestion_hour,
    coalesce(o.invoice_no, '') = '' AS blank_invoice_no,
    coalesce(o.stock_code, '') = '' AS blank_stock_code,
    o.quantity IS NULL AS bad_quantity,
    o.invoice_date IS NULL AS bad_invoice_date
FROM typed_orders o
