-- The lines of the deliveries that a load uses.
-- uses: delivered_fields, delivery_statuses
SELECT feed, ingestion_date, ingestion_hour, file_id, fields
FROM delivery_statuses JOIN delivered_fields USING (file_id)
WHERE status = 'used'
