WITH confirmed AS (
    SELECT *
    FROM (SELECT DISTINCT user_id, event_type, ts::DATE AS valid_from FROM events)
    WHERE user_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY user_id, valid_from) = 1
), starts AS (
    SELECT *
    FROM confirmed
    WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR event_type IS DISTINCT FROM lag(event_type) OVER w
)
SELECT
    *,
    lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) - 1 AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
