WITH feeds (feed, row_count, distinct_rows, blanks) AS (
    SELECT 'customers', count(*), count(DISTINCT t), MAP {
        'customer_id': count(*) - count(nullif(trim(customer_id, ' '), '')),
        'country': count(*) - count(nullif(trim(country, ' '), ''))
    }
    FROM bronze_customers t
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT t), MAP {
        'stock_code': count(*) - count(nullif(trim(stock_code, ' '), '')),
        'description': count(*) - count(nullif(trim(description, ' '), '')),
        'unit_price': count(*) - count(nullif(trim(unit_price, ' '), ''))
    }
    FROM bronze_products t
    UNION ALL
    SELECT 'orders', count(*), count(DISTINCT t), MAP {
        'invoice_no': count(*) - count(nullif(trim(invoice_no, ' '), '')),
        'stock_code': count(*) - count(nullif(trim(stock_code, ' '), '')),
        'quantity': count(*) - count(nullif(trim(quantity, ' '), '')),
        'invoice_date': count(*) - count(nullif(trim(invoice_date, ' '), '')),
        'customer_id': count(*) - count(nullif(trim(customer_id, ' '), ''))
    }
    FROM bronze_orders t
)
SELECT
    feed,
    unnest(map_keys(blanks)) AS column_name,
    row_count,
    cardinality(blanks)::INTEGER AS column_count,
    unnest(map_values(blanks)) AS null_or_blank,
    row_count - distinct_rows AS duplicate_rows
FROM feeds
