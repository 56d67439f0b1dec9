-- uses: delivered_fields
WITH headers AS (
    SELECT file_id, feed, list_transform(
        regexp_extract_all(',' || header_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END, '')
    ) AS names
    FROM landing_files
    WHERE regexp_matches(header_text, '[^[:space:]]')
),
cells AS (
    SELECT file_id, feed, len(names) AS width, unnest(names) AS name,
        generate_subscripts(names, 1) AS place,
        CASE WHEN fields IS NOT NULL THEN list_resize(fields, len(names)) END AS line
    FROM headers LEFT JOIN delivered_fields USING (file_id)
),
checked AS (
    SELECT *, line[place] AS cell, coalesce(trim(cell, ' ') = '', true) AS is_blank,
        CASE name
            WHEN 'Quantity' THEN try_cast(
                regexp_extract(cell, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER
            ) IS NOT NULL
            WHEN 'InvoiceDate' THEN
                regexp_full_match(cell, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
                AND cell NOT LIKE '%/0000 %' AND try_strptime(cell, '%m/%d/%Y %H:%M') IS NOT NULL
            WHEN 'UnitPrice' THEN isfinite(try_cast(regexp_extract(
                cell, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
            ) AS DOUBLE))
        END AS parses
    FROM cells
)
SELECT
    file_id,
    feed,
    place::INTEGER AS column_position,
    name AS column_name,
    count(line) AS row_count,
    width::INTEGER AS column_count,
    count(line) FILTER (is_blank) AS null_or_blank,
    CASE WHEN name IN ('Quantity', 'InvoiceDate', 'UnitPrice')
        THEN count(line) FILTER (NOT is_blank AND parses IS NOT TRUE) END AS unparseable,
    count(line) - count(DISTINCT line) AS duplicate_rows
FROM checked
GROUP BY file_id, feed, place, name, width
