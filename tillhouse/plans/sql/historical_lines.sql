-- The lines that a product version covers, at its price.
-- uses: clean_orders, dim_product
SELECT o.*, p.valid_from AS product_valid_from, p.unit_price, o.quantity * p.unit_price AS revenue
FROM clean_orders o
JOIN dim_product p ON p.stock_code = o.stock_code
    AND o.invoice_date::DATE BETWEEN p.valid_from AND coalesce(p.valid_to, 'infinity'::DATE)
