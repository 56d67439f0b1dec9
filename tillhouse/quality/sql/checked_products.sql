-- uses: typed_products
SELECT
    stock_code, description, unit_price, ingestion_date,
    coalesce(trim(stock_code, ' '), '') = '' AS blank_stock_code,
    price IS NULL AS bad_price,
    coalesce(trim(description, ' '), '') = '' AS blank_description,
    is_note AS operational_description
FROM typed_products
