-- uses: checked_products
SELECT *
FROM checked_products
WHERE blank_stock_code OR bad_price OR blank_description OR operational_description
