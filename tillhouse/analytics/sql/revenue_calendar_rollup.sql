-- uses: priced_lines
WITH periods AS (
    SELECT
        *,
        unnest(CASE
            WHEN invoice_date IS NULL THEN ['total', 'undated']
            ELSE ['total', 'year', 'quarter', 'month']
        END) AS period_level
    FROM priced_lines
)
SELECT
    period_level,
    if(period_level <> 'total', year(invoice_date), NULL)::INTEGER AS year,
    if(period_level IN ('quarter', 'month'), quarter(invoice_date), NULL)::INTEGER AS quarter,
    if(period_level = 'month', month(invoice_date), NULL)::INTEGER AS month,
    count(*) AS line_count,
    count(DISTINCT invoice_no) AS invoice_count,
    coalesce(sum(quantity), 0)::BIGINT AS net_quantity,
    round(coalesce(sum(revenue), 0), 6) AS net_revenue,
    round(coalesce(sum(revenue) FILTER (is_cancellation), 0), 6) AS cancelled_revenue
FROM periods
GROUP BY ALL
