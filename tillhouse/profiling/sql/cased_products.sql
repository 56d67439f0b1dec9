-- Every raw product row with the case of its description, and the cases of its code on that date.
SELECT
    *,
    description = upper(description) AS is_upper,
    bool_or(description = upper(description)) OVER listing AS any_upper,
    bool_or(description <> upper(description)) OVER listing AS any_non_upper
FROM bronze_products
WINDOW listing AS (PARTITION BY ingestion_date, stock_code)
