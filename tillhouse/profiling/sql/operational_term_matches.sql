-- uses: typed_products
SELECT description, lower(trim(description, ' ')) AS term, count(*) AS row_count
FROM typed_products
WHERE is_note
GROUP BY description
