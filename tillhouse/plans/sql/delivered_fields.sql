-- The fields of every delivered line that isn't blank. An empty field is null.
SELECT
    file_id,
    list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END, '')
    ) AS fields
FROM landing_lines
WHERE regexp_matches(line_text, '[^[:space:]]')
