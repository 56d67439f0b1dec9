-- uses: historical_lines, customer_versions
SELECT
    invoice_no, stock_code, quantity, invoice_date, o.customer_id,
    product_valid_from, unit_price, revenue,
    c.valid_from AS customer_valid_from,
    CASE WHEN c.customer_id IS NULL THEN 'Unknown' ELSE c.country END AS country
FROM historical_lines o
LEFT JOIN customer_versions c ON c.customer_id = o.customer_id
    AND o.invoice_date::DATE BETWEEN c.valid_from AND coalesce(c.valid_to, 'infinity'::DATE)
