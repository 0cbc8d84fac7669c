SELECT order_id, sha256(order_id) AS order_hk, min(load_ts) AS load_ts
FROM counted_orders
GROUP BY order_id
HAVING min(load_ts) >= TIMESTAMP '2025-12-01'
