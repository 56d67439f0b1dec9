-- uses: typed_orders
SELECT
    ingestion_date,
    count(*) AS row_count,
    count(*) - count(invoice_date) AS undated_rows,
    min(invoice_date) AS first_invoice_date,
    max(invoice_date) AS last_invoice_date,
    count(*) FILTER (invoice_date::DATE < ingestion_date) AS late_rows,
    count(*) FILTER (invoice_date::DATE > ingestion_date) AS future_rows,
    max(ingestion_date - invoice_date::DATE)::INTEGER AS max_lag_days
FROM typed_orders
GROUP BY ingestion_date
