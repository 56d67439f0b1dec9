-- uses: new_clean_products, delivered_rows
SELECT
    *,
    ingestion_date IN (SELECT ingestion_date FROM delivered_rows WHERE feed = 'products')
        AS refreshed
FROM new_clean_products
