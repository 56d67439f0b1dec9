-- The lines that have a product, at its current price.
-- uses: clean_orders, dim_product
SELECT o.*, p.unit_price, o.quantity * p.unit_price AS revenue, p.valid_from AS product_valid_from
FROM clean_orders o
JOIN dim_product p ON p.stock_code = o.stock_code AND p.is_current
