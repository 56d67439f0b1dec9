-- uses: typed_products
SELECT
    upper(trim(stock_code, ' ')) AS stock_code,
    trim(description, ' ') AS description,
    price AS unit_price,
    ingestion_date
FROM typed_products
WHERE trim(description, ' ') <> '' AND NOT is_note
