-- The priced lines with the current version of their customer.
-- uses: priced_lines, customer_versions
SELECT
    o.*,
    strftime(o.invoice_date, '%Y%m%d')::INTEGER AS date_key,
    c.valid_from AS customer_valid_from,
    c.customer_id IS NULL AS unknown_customer,
    CASE WHEN c.customer_id IS NULL THEN 'Unknown' ELSE c.country END AS country
FROM priced_lines o
LEFT JOIN customer_versions c ON c.customer_id = o.customer_id AND c.is_current
