-- uses: customer_versions
SELECT country, count(DISTINCT customer_id) AS customer_count
FROM customer_versions
WHERE is_current
GROUP BY country
ORDER BY customer_count DESC, country NULLS LAST
LIMIT 10
