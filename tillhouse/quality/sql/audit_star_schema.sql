-- uses: audit_single_current, audit_validity_ranges, audit_duplicate_keys
-- uses: audit_fact_references, audit_fact_revenue
WITH checks (table_name, checked_rows, rule_name) AS (
    SELECT
        'archive_dim_customer', count(*),
        unnest(['single_current', 'validity_ranges', 'duplicate_keys'])
    FROM archive_dim_customer
    UNION ALL
    SELECT
        'archive_dim_product', count(*),
        unnest(['single_current', 'validity_ranges', 'duplicate_keys'])
    FROM archive_dim_product
    UNION ALL
    SELECT 'archive_dim_date', count(*), 'duplicate_keys' FROM archive_dim_date
    UNION ALL
    SELECT
        'archive_fact_orders', count(*),
        unnest([
            'duplicate_keys', 'customer_reference', 'product_reference', 'date_reference', 'revenue'
        ])
    FROM archive_fact_orders
), failures (rule_name, table_name, failed) AS (
    SELECT 'single_current', 'archive_dim_' || dimension, version_count FROM audit_single_current
    UNION ALL
    SELECT
        'validity_ranges', 'archive_dim_' || dimension,
        undated_rows + inverted_rows + overlapping_rows
    FROM audit_validity_ranges
    UNION ALL
    SELECT 'duplicate_keys', table_name, row_count FROM audit_duplicate_keys
    UNION ALL
    SELECT replace(key_column, 'key', 'reference'), 'archive_fact_orders', line_count
    FROM audit_fact_references
    UNION ALL
    SELECT 'revenue', 'archive_fact_orders', count(*) FROM audit_fact_revenue
)
SELECT
    rule_name, table_name, checked_rows,
    coalesce(sum(failed), 0)::BIGINT AS failed_rows,
    failed_rows = 0 AS passed
FROM checks LEFT JOIN failures USING (rule_name, table_name)
GROUP BY rule_name, table_name, checked_rows
