WITH applied AS (
    SELECT 'before' AS state, * FROM order_extracts WHERE arrived_at < TIMESTAMP '2025-06-05'
    UNION ALL SELECT 'after', * FROM order_extracts WHERE least(arrived_at, load_ts) < TIMESTAMP '2025-06-05'
), counted AS (
    SELECT state, order_id, load_ts, struct_pack(customer_id, product_id, order_date, quantity) AS attributes
    FROM applied WHERE order_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY state, order_id, load_ts)
), versions AS (
    FROM counted QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY state, order_id ORDER BY load_ts)
)
SELECT order_id, load_ts,
       CASE WHEN b.state IS NULL THEN 'added' WHEN a.state IS NULL THEN 'removed' ELSE 'replaced' END AS change_kind,
       unnest(coalesce(a.attributes, b.attributes))
FROM (FROM versions WHERE state = 'before') b FULL JOIN (FROM versions WHERE state = 'after') a USING (order_id, load_ts)
WHERE a.attributes IS DISTINCT FROM b.attributes
