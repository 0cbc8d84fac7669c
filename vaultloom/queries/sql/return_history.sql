SELECT return_id, load_ts, order_id, product_id, customer_id, return_date, refund_amount, reason,
       sha256(return_id) AS return_hk
FROM return_versions
