-- uses: clean_orders, clean_products, dim_product
SELECT
    invoice_no, stock_code, quantity, invoice_date, customer_id,
    CASE
        WHEN stock_code IS NULL THEN 'no_code'
        WHEN stock_code IN (SELECT stock_code FROM clean_products) THEN 'conflicting'
        WHEN stock_code IN (SELECT upper(trim(stock_code, ' ')) FROM bronze_products)
            THEN 'unusable_description'
        ELSE 'unlisted'
    END AS reason
FROM clean_orders ANTI JOIN dim_product USING (stock_code)
