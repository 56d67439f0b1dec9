-- The sales to known customers before the default run date.
-- uses: located_lines
SELECT *, invoice_date::DATE AS day
FROM located_lines
WHERE quantity > 0 AND NOT is_cancellation AND NOT unknown_customer
    AND invoice_date < TIMESTAMP '2024-03-06'
