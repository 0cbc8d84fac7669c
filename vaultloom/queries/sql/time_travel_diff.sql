WITH earlier AS (
    FROM product_versions WHERE load_ts <= TIMESTAMP '2025-07-29'
    QUALIFY load_ts = max(load_ts) OVER (PARTITION BY product_id)
),
later AS (
    FROM product_versions WHERE load_ts <= TIMESTAMP '2025-12-01'
    QUALIFY load_ts = max(load_ts) OVER (PARTITION BY product_id)
)
SELECT product_id, CASE WHEN e.load_ts IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
       l.load_ts AS active_since, l.product_name, l.category, l.price,
       e.product_name AS old_product_name, e.category AS old_category, e.price AS old_price
FROM later l LEFT JOIN earlier e USING (product_id)
WHERE e.load_ts IS NULL OR (l.product_name, l.category, l.price) IS DISTINCT FROM (e.product_name, e.category, e.price)
