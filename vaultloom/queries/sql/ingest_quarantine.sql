SELECT record_source, row_id, load_ts AS ingestion_time, order_id, customer_id, product_id,
       if(record_source = 'customer', 'REDACTED', NULL) AS customer_name, sha256(email) AS email, join_date,
       product_name, category, price, order_date, quantity, return_date, refund_amount, reason
FROM delivered
WHERE business_key IS NULL
