SELECT order_id, first_load_ts, n_links, n_versions, last_version_ts
FROM (SELECT order_id, min(load_ts) AS first_load_ts, count(*) AS n_links FROM order_links GROUP BY ALL)
JOIN (SELECT order_id, count(*) AS n_versions, max(load_ts) AS last_version_ts FROM order_versions GROUP BY ALL)
USING (order_id)
