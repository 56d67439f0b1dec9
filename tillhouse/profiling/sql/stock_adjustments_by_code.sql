-- uses: typed_orders
SELECT raw.stock_code, count(*) AS line_count, sum(quantity)::BIGINT AS net_quantity
FROM typed_orders
WHERE quantity <= 0 AND raw.invoice_no NOT LIKE 'C%'
GROUP BY ALL
