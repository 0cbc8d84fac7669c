WITH offers AS (
    SELECT 'hub_product' AS table_name, load_ts, count(DISTINCT product_id) AS n_offered FROM product_extracts GROUP BY ALL
    UNION ALL SELECT 'sat_product', load_ts, count(DISTINCT product_id) FROM product_extracts GROUP BY ALL
    UNION ALL SELECT 'hub_order', load_ts, count(DISTINCT order_id) FROM order_extracts GROUP BY ALL
    UNION ALL SELECT 'sat_order', load_ts, count(DISTINCT order_id) FROM order_extracts GROUP BY ALL
    UNION ALL SELECT 'link_order', load_ts,
                     count(DISTINCT (customer_id, order_id, product_id)) FILTER (order_id IS NOT NULL)
    FROM order_extracts GROUP BY ALL
), additions AS (
    SELECT 'hub_product' AS table_name, min(load_ts) AS load_ts FROM counted_products GROUP BY product_id
    UNION ALL SELECT 'sat_product', load_ts FROM product_versions
    UNION ALL SELECT 'hub_order', min(load_ts) FROM counted_orders GROUP BY order_id
    UNION ALL SELECT 'sat_order', load_ts FROM order_versions
    UNION ALL SELECT 'link_order', load_ts FROM order_links
)
SELECT o.table_name, o.load_ts, n_offered, count(a.load_ts) AS n_new, count(a.load_ts) = 0 AS skipped
FROM offers o LEFT JOIN additions a USING (table_name, load_ts)
GROUP BY ALL
