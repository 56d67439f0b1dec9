-- uses: checked_orders
SELECT *
FROM checked_orders
WHERE blank_invoice_no OR blank_stock_code OR bad_quantity OR bad_invoice_date
