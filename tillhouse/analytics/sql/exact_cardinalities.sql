-- What the sketches of distinct keys estimate.
-- uses: typed_orders
SELECT
    period_level,
    CASE period_level
        WHEN 'day' THEN ingestion_date
        WHEN 'month' THEN date_trunc('month', ingestion_date)::DATE
    END AS period_start,
    count(*) AS row_count,
    count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT stock_code) AS stock_codes,
    count(DISTINCT customer_id) AS customers
FROM (SELECT *, unnest(['day', 'month', 'total']) AS period_level FROM typed_orders)
GROUP BY ALL
