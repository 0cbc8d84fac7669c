SELECT customer_id, order_id, product_id, return_id, sha256(customer_id) AS customer_hk, sha256(order_id) AS order_hk,
       sha256(product_id) AS product_hk, sha256(return_id) AS return_hk
FROM (FROM order_links WHERE load_ts <= TIMESTAMP '2025-07-29')
LEFT JOIN (FROM return_links WHERE load_ts <= TIMESTAMP '2025-07-29') USING (customer_id, order_id, product_id)
WHERE customer_id IN (SELECT customer_id FROM customer_extracts WHERE load_ts <= TIMESTAMP '2025-07-29')
  AND product_id IN (SELECT product_id FROM product_extracts WHERE load_ts <= TIMESTAMP '2025-07-29')
