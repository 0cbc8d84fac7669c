WITH stored AS (
    SELECT 'raw_product' AS table_name, NULL AS order_id, load_ts FROM product_extracts WHERE product_id IS NOT NULL
    UNION ALL SELECT 'sat_order', order_id, load_ts FROM order_versions
), judged AS (
    SELECT *, max(load_ts) FILTER (load_ts < TIMESTAMP '2025-07-29') OVER (PARTITION BY table_name, order_id) AS needed_from
    FROM stored
)
SELECT table_name, load_ts, count(*) FILTER (load_ts < needed_from) AS n_removed, count(*) - n_removed AS n_kept
FROM judged
GROUP BY table_name, load_ts
