-- What each product sold in the two weeks before the cut-off, and in the two weeks from it on.
-- uses: clean_orders
WITH sales AS (
    SELECT stock_code, quantity, invoice_date::DATE - DATE '2024-02-21' AS day
    FROM clean_orders
    WHERE quantity > 0 AND NOT is_cancellation AND stock_code IS NOT NULL
)
SELECT
    stock_code,
    coalesce(sum(quantity) FILTER (day BETWEEN -14 AND -1), 0)::BIGINT AS baseline_units,
    coalesce(sum(quantity) FILTER (day BETWEEN 0 AND 13), 0)::BIGINT AS actual_units
FROM sales
GROUP BY stock_code
HAVING min(day) < 0
