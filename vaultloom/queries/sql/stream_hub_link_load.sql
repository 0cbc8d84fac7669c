SELECT customer_id, order_id, product_id, sha256(order_id) AS order_hk, load_ts AS link_load_ts,
       min(load_ts) OVER (PARTITION BY order_id) AS hub_load_ts
FROM order_links
