-- uses: clean_orders
SELECT
    c.invoice_no, c.stock_code, c.quantity, c.invoice_date, c.customer_id,
    s.invoice_no AS sale_invoice_no,
    s.invoice_date AS sale_invoice_date,
    s.quantity AS sale_quantity
FROM (FROM clean_orders WHERE is_cancellation) c
LEFT JOIN (
    FROM clean_orders
    WHERE quantity > 0 AND NOT is_cancellation AND customer_id <> '' AND stock_code <> ''
) s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code
    AND s.invoice_date <= c.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY c.invoice_no, c.stock_code, c.quantity, c.invoice_date, c.customer_id
    ORDER BY s.invoice_date DESC, s.invoice_no DESC, s.quantity DESC
) = 1
