-- uses: typed_orders, typed_products
SELECT
    'unit_price' AS column_name,
    count(*) AS row_count,
    min(price) AS min_value,
    max(price) AS max_value,
    count(*) FILTER (price <= 0) AS non_positive_rows,
    count(*) - count(unit_price) AS null_rows,
    count(unit_price) - count(price) AS unparseable_rows
FROM typed_products
UNION ALL
SELECT
    'quantity',
    count(*),
    min(quantity),
    max(quantity),
    count(*) FILTER (quantity <= 0),
    count(*) - count(raw.quantity),
    count(raw.quantity) - count(quantity)
FROM typed_orders
