-- uses: located_lines, clean_customers
WITH causes AS (
    SELECT
        *,
        CASE
            WHEN customer_id IS NULL THEN 'missing'
            WHEN customer_id IN (SELECT customer_id FROM clean_customers) THEN 'conflicting'
            ELSE 'unlisted'
        END AS cause
    FROM located_lines
    WHERE unknown_customer
)
SELECT
    cause,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(revenue) AS total_revenue
FROM causes
GROUP BY cause
