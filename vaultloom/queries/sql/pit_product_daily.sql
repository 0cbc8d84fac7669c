SELECT k.product_id, midnight::DATE AS ref_date, load_ts IS NOT NULL AS is_known, category, price
FROM (
    SELECT product_id, unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS midnight
    FROM products
) k
ASOF LEFT JOIN counted_products p ON p.product_id = k.product_id AND p.load_ts <= midnight
