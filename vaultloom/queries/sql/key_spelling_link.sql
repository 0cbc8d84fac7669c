WITH hubs(hub_name, business_key, load_ts) AS (
    SELECT 'hub_customer', customer_id, min(load_ts) FROM customer_extracts GROUP BY customer_id
    UNION ALL SELECT 'hub_product', product_id, min(load_ts) FROM product_extracts GROUP BY product_id
    UNION ALL SELECT 'hub_order', order_id, min(load_ts) FROM order_extracts GROUP BY order_id
)
SELECT *, first(business_key ORDER BY load_ts, business_key) OVER alike AS master_key, count(*) OVER alike AS n_spellings
FROM hubs
WHERE business_key IS NOT NULL
WINDOW alike AS (
    PARTITION BY hub_name, translate(trim(business_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
QUALIFY n_spellings > 1
