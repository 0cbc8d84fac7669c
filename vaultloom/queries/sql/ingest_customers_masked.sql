SELECT row_id, customer_id, customer_name, email, join_date, load_ts AS ingestion_time, 'customer' AS record_source
FROM masked_customers
WHERE customer_id IS NOT NULL
