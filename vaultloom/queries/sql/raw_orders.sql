SELECT row_id, order_id, customer_id, product_id, order_date, quantity
FROM order_extracts
WHERE order_id IS NOT NULL
