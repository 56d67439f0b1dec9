SELECT
    order_key, invoice_no, quantity, unit_price, revenue, quantity * unit_price AS expected_revenue
FROM archive_fact_orders
WHERE revenue IS DISTINCT FROM expected_revenue
