-- The fact table after a build on the delivered files, per country and day.
-- uses: new_located_lines
SELECT country, date_key, count(*) AS line_count, sum(quantity)::BIGINT AS net_quantity
FROM new_located_lines
GROUP BY ALL
