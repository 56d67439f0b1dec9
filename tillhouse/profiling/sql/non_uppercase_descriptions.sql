SELECT description, count(*) AS row_count, count(DISTINCT stock_code) AS code_count
FROM bronze_products
WHERE description <> upper(description)
GROUP BY description
