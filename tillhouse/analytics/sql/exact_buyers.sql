-- What the sketches of buyers estimate.
-- uses: clean_orders
SELECT stock_code, count(DISTINCT customer_id) AS buyers
FROM clean_orders
WHERE quantity > 0 AND NOT is_cancellation AND stock_code <> '' AND customer_id <> ''
GROUP BY stock_code
