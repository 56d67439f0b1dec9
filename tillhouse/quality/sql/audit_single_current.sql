-- uses: archived_versions
SELECT
    dimension, business_key,
    count(*) AS version_count,
    count(*) FILTER (is_current) AS current_count
FROM archived_versions
GROUP BY ALL
HAVING current_count <> 1
