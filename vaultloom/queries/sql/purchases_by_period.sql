SELECT customer_id, product_id, order_date < DATE '2025-10-01' AS is_training
FROM shop_orders
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
