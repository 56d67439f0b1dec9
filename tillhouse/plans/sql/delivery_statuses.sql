-- uses: delivered_fields
SELECT
    *,
    CASE
        WHEN NOT accepted THEN 'refused'
        WHEN NOT has_data THEN 'empty'
        WHEN row_number() OVER (
            PARTITION BY accepted, has_data, feed, ingestion_date,
                CASE WHEN feed = 'orders' THEN ingestion_hour END
            ORDER BY delivered_at DESC, file_id DESC
        ) > 1 THEN 'superseded'
        ELSE 'used'
    END AS status
FROM (
    SELECT
        *,
        coalesce(header_text = CASE feed
            WHEN 'customers' THEN 'CustomerID,Country'
            WHEN 'products' THEN 'StockCode,Description,UnitPrice'
            WHEN 'orders' THEN 'InvoiceNo,StockCode,Quantity,InvoiceDate,CustomerID'
        END, false) AS accepted,
        file_id IN (SELECT file_id FROM delivered_fields) AS has_data
    FROM landing_files
)
