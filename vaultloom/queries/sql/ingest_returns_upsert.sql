SELECT return_id, order_id, product_id, customer_id, return_date, refund_amount, reason, load_ts AS ingestion_time,
       'returnsRefunds' AS record_source
FROM shop_returns
