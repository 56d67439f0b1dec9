SELECT
    ingestion_date,
    country,
    count(*) AS row_count,
    (row_number() OVER (
        PARTITION BY ingestion_date ORDER BY count(*) DESC, country NULLS LAST
    ))::INTEGER AS frequency_rank
FROM bronze_customers
GROUP BY ingestion_date, country
QUALIFY frequency_rank <= 10
