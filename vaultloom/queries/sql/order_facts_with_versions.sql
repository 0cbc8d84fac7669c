SELECT l.order_id, l.customer_id, l.product_id, l.load_ts AS link_load_ts, order_date, quantity,
       (SELECT coalesce(max(v.load_ts) FILTER (v.load_ts <= l.load_ts), min(v.load_ts))
        FROM customer_versions v WHERE v.customer_id = l.customer_id) AS customer_since,
       p.load_ts AS product_since, price
FROM order_links l
JOIN shop_orders o ON o.order_id = l.order_id
LEFT JOIN product_versions p ON p.product_id = l.product_id
QUALIFY row_number() OVER (
    PARTITION BY l.order_id, l.customer_id, l.product_id
    ORDER BY if(p.load_ts <= l.load_ts, p.load_ts, NULL) DESC NULLS LAST, p.load_ts
) = 1
