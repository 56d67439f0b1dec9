-- For the default threshold. Each step adds one greater code to every frequent set.
-- uses: clean_orders
WITH RECURSIVE contents AS (
    SELECT DISTINCT invoice_no, stock_code
    FROM clean_orders
    WHERE quantity > 0 AND NOT is_cancellation AND invoice_no <> '' AND stock_code <> ''
), sets AS (
    SELECT [stock_code] AS codes, list(invoice_no) AS invoices
    FROM contents
    GROUP BY stock_code
    HAVING count(*) >= 25
    UNION ALL
    SELECT list_append(codes, stock_code), list(invoice_no)
    FROM (SELECT codes, unnest(invoices) AS invoice_no FROM sets)
    JOIN contents USING (invoice_no)
    WHERE stock_code > codes[-1]
    GROUP BY codes, stock_code
    HAVING count(*) >= 25
)
SELECT
    codes AS stock_codes,
    len(codes)::INTEGER AS set_size,
    len(invoices) AS invoice_count,
    len(invoices) / (SELECT count(DISTINCT invoice_no) FROM contents) AS support
FROM sets
WHERE len(codes) > 1
