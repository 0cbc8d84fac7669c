SELECT product_id, load_ts AS active_since, category,
       (SELECT category FROM products p WHERE p.product_id = v.product_id) AS current_category,
       (SELECT category FROM product_versions e
        WHERE e.product_id = v.product_id AND e.load_ts < v.load_ts AND e.category IS DISTINCT FROM v.category
        ORDER BY e.load_ts DESC LIMIT 1) AS previous_category,
       (lead(load_ts) OVER timeline IS NULL)::INT AS current_ver,
       coalesce((lead(load_ts) OVER timeline)::DATE, DATE '9999-12-31') AS expiry_date
FROM product_versions v
WINDOW timeline AS (PARTITION BY product_id ORDER BY load_ts)
