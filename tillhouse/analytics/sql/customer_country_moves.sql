-- uses: customer_versions
SELECT
    a.country AS from_country,
    b.country AS to_country,
    count(*) AS move_count,
    count(DISTINCT a.customer_id) AS customer_count,
    count(c.customer_id) FILTER (c.country IS NOT DISTINCT FROM a.country) AS reverted_moves
FROM customer_versions a
JOIN customer_versions b ON b.customer_id = a.customer_id AND b.valid_from = a.valid_to + 1
LEFT JOIN customer_versions c ON c.customer_id = b.customer_id AND c.valid_from = b.valid_to + 1
GROUP BY ALL
