-- uses: located_lines
SELECT country, sum(revenue) AS total_revenue
FROM located_lines
GROUP BY country
ORDER BY total_revenue DESC NULLS LAST, country NULLS LAST
