SELECT k.order_id, ref_ts, o.load_ts AS order_version_ts, o.customer_id, c.load_ts AS customer_version_ts, o.product_id,
       p.load_ts AS product_version_ts
FROM (SELECT order_id, unnest((SELECT list(DISTINCT ref_ts) FROM reference_dates)) AS ref_ts FROM shop_orders) k
ASOF JOIN order_versions o ON o.order_id = k.order_id AND o.load_ts <= ref_ts
ASOF LEFT JOIN customer_versions c ON c.customer_id = o.customer_id AND c.load_ts <= ref_ts
ASOF LEFT JOIN product_versions p ON p.product_id = o.product_id AND p.load_ts <= ref_ts
