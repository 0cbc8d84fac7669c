SELECT record_source, row_id, business_key, load_ts AS ingestion_time
FROM delivered
WHERE business_key IS NOT NULL
