SELECT 'hub_customer' AS table_name, count(*) AS n_rows, count(*) AS n_keys, max(first_ts) AS last_load_ts
FROM (SELECT min(load_ts) AS first_ts FROM counted_customers GROUP BY customer_id)
UNION ALL SELECT 'hub_product', count(*), count(*), max(first_ts)
FROM (SELECT min(load_ts) AS first_ts FROM counted_products GROUP BY product_id)
UNION ALL SELECT 'hub_order', count(*), count(*), max(first_ts)
FROM (SELECT min(load_ts) AS first_ts FROM counted_orders GROUP BY order_id)
UNION ALL SELECT 'link_order', count(*), count(DISTINCT order_id), max(load_ts) FROM order_links
UNION ALL SELECT 'link_return', count(*), count(DISTINCT return_id), max(load_ts) FROM return_links
UNION ALL SELECT 'sat_customer', count(*), count(DISTINCT customer_id), max(load_ts) FROM customer_versions
UNION ALL SELECT 'sat_product', count(*), count(DISTINCT product_id), max(load_ts) FROM product_versions
UNION ALL SELECT 'sat_order', count(*), count(DISTINCT order_id), max(load_ts) FROM order_versions
UNION ALL SELECT 'sat_return', count(*), count(DISTINCT return_id), max(load_ts) FROM return_versions
