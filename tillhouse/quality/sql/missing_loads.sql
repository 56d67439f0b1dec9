WITH loads AS (
    FROM (
        SELECT 'customers' AS feed, ingestion_date, NULL::INTEGER AS ingestion_hour, count(*) AS n
        FROM bronze_customers GROUP BY ALL
        UNION ALL
        SELECT 'products', ingestion_date, NULL, count(*) FROM bronze_products GROUP BY ALL
        UNION ALL
        SELECT 'orders', ingestion_date, ingestion_hour, count(*) FROM bronze_orders GROUP BY ALL
    )
    WHERE ingestion_date < DATE '2024-03-06'
),
days AS (
    SELECT
        feed,
        unnest(generate_series(min(ingestion_date), DATE '2024-03-05', INTERVAL 1 DAY))::DATE
            AS ingestion_date,
        max(ingestion_date) AS last_load,
        list(DISTINCT yearweek(ingestion_date)) AS active_weeks
    FROM loads GROUP BY feed
),
slots AS (
    SELECT days.feed, days.ingestion_date, hours.ingestion_hour, n,
        days.ingestion_date <= last_load
            AND list_contains(active_weeks, yearweek(days.ingestion_date)) AS is_active
    FROM days
    JOIN (SELECT DISTINCT feed, ingestion_hour FROM loads) AS hours USING (feed)
    LEFT JOIN loads ON loads.feed = days.feed AND loads.ingestion_date = days.ingestion_date
        AND loads.ingestion_hour IS NOT DISTINCT FROM hours.ingestion_hour
)
SELECT feed, ingestion_date, ingestion_hour, median(n) OVER weeks AS usual_rows
FROM slots
WINDOW weeks AS (PARTITION BY feed, dayofweek(ingestion_date), ingestion_hour)
QUALIFY n IS NULL AND 2 * count(n) OVER weeks > count(*) FILTER (is_active) OVER weeks
