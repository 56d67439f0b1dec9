-- uses: located_lines
SELECT
    invoice_date::DATE AS invoice_day,
    country,
    count(*) AS line_count,
    round(coalesce(sum(revenue), 0), 6) AS net_revenue
FROM located_lines
WHERE invoice_date IS NOT NULL
GROUP BY ALL
