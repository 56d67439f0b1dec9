-- The dimension without its surrogate key, for the default cut-off.
-- uses: dim_customer
SELECT
    *,
    CASE
        WHEN valid_from >= DATE '2024-03-01' THEN 'inserted'
        WHEN lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from)
            >= DATE '2024-03-01' THEN 'closed'
        ELSE 'unchanged'
    END AS merge_result
FROM dim_customer
