-- uses: cased_products
SELECT
    ingestion_date,
    count(*) FILTER (is_upper) AS upper_rows,
    count(*) FILTER (NOT is_upper) AS non_upper_rows,
    count(*) FILTER (description IS NULL) AS null_rows,
    count(DISTINCT [stock_code]) FILTER (any_non_upper AND any_upper) AS codes_with_both,
    count(DISTINCT [stock_code]) FILTER (any_non_upper AND NOT any_upper) AS codes_without_upper
FROM cased_products
GROUP BY ingestion_date
