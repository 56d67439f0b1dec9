-- uses: purchases
SELECT
    customer_id,
    country,
    min(day) AS first_purchase,
    (DATE '2024-03-06' - max(day))::INTEGER AS recency_days,
    count(DISTINCT invoice_no) AS invoice_count,
    round(coalesce(sum(revenue), 0), 6) AS spend
FROM purchases
GROUP BY customer_id, country
