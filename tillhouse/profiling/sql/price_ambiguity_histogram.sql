-- uses: staged_products
SELECT ingestion_date, stage, distinct_prices, count(*) AS code_count
FROM (
    SELECT ingestion_date, stage, stock_code, count(DISTINCT price) AS distinct_prices
    FROM staged_products
    GROUP BY ALL
)
GROUP BY ALL
