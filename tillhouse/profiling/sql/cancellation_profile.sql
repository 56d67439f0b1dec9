-- uses: typed_orders
SELECT
    count(*) FILTER (raw.invoice_no LIKE 'C%') AS cancellation_lines,
    count(*) FILTER (quantity < 0) AS negative_quantity_lines,
    count(*) FILTER (adjusts AND raw.customer_id IS NULL) AS adjustments_without_customer,
    count(*) FILTER (adjusts AND raw.customer_id IS NOT NULL) AS adjustments_with_customer
FROM (SELECT *, quantity <= 0 AND raw.invoice_no NOT LIKE 'C%' AS adjusts FROM typed_orders)
