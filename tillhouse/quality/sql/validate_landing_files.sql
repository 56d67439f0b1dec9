-- uses: delivered_fields, delivery_statuses
SELECT
    file_id,
    feed,
    status,
    count(fields) AS data_lines,
    coalesce(any_value(all_lines), 0) - count(fields) AS blank_lines,
    count(*) FILTER (len(fields) < width) AS short_lines,
    count(*) FILTER (len(fields) > width) AS long_lines
FROM delivery_statuses
LEFT JOIN (VALUES ('customers', 2), ('products', 3), ('orders', 5)) widths(feed, width) USING (feed)
LEFT JOIN (SELECT file_id, count(*) AS all_lines FROM landing_lines GROUP BY ALL) USING (file_id)
LEFT JOIN delivered_fields USING (file_id)
GROUP BY file_id, feed, status
