-- The fact table without its surrogate keys.
-- uses: located_lines
SELECT
    invoice_no, stock_code, quantity, invoice_date, customer_id,
    date_key, unit_price, revenue, is_cancellation, unknown_customer
FROM located_lines
