SELECT
    customer_id,
    count(*) AS line_count,
    coalesce(
        trim(customer_id, ' ') IN (SELECT trim(customer_id, ' ') FROM bronze_customers), false
    ) AS matches_when_trimmed
FROM bronze_orders ANTI JOIN bronze_customers USING (customer_id)
GROUP BY customer_id
