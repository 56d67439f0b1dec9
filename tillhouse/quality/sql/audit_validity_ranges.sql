-- A sound range meets itself, so it overlaps if it meets more than one.
-- uses: archived_versions
WITH ranges AS (
    SELECT *, coalesce(valid_to, 'infinity'::DATE) AS last_day FROM archived_versions
), judged AS (
    SELECT
        *,
        valid_from <= last_day AND (
            SELECT count(*) > 1
            FROM ranges other
            WHERE other.dimension = this.dimension AND other.business_key = this.business_key
                AND other.valid_from <= other.last_day
                AND other.valid_from <= this.last_day AND this.valid_from <= other.last_day
        ) AS overlapping
    FROM ranges this
)
SELECT
    dimension, business_key,
    count(*) AS version_count,
    count(*) FILTER (valid_from IS NULL) AS undated_rows,
    count(*) FILTER (valid_to < valid_from) AS inverted_rows,
    count(*) FILTER (overlapping) AS overlapping_rows
FROM judged
GROUP BY ALL
HAVING undated_rows + inverted_rows + overlapping_rows > 0
