SELECT p.product_id, category, count(DISTINCT o.order_id) AS n_orders, count(DISTINCT r.order_id) AS n_returned,
       count(return_id) AS n_returns, n_returned / nullif(n_orders, 0) AS return_rate,
       coalesce(sum(refund_amount), 0) AS refunds
FROM products p
LEFT JOIN shop_orders o ON o.product_id = p.product_id
LEFT JOIN shop_returns r ON r.order_id = o.order_id
GROUP BY p.product_id, category
