SELECT
    count(*) AS row_count,
    count(DISTINCT invoice_no) AS distinct_invoices,
    count(DISTINCT stock_code) AS distinct_stock_codes,
    count(DISTINCT customer_id) AS distinct_customers
FROM bronze_orders
