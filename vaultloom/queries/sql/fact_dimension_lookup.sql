SELECT order_id, order_date, o.customer_id, o.product_id, c.load_ts AS customer_since, p.load_ts AS product_since,
       category, price, quantity * price AS amount
FROM shop_orders o
ASOF LEFT JOIN customer_versions c ON c.customer_id = o.customer_id AND c.load_ts <= order_date::TIMESTAMP
ASOF LEFT JOIN product_versions p ON p.product_id = o.product_id AND p.load_ts <= order_date::TIMESTAMP
