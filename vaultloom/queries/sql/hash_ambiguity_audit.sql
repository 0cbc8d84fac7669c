SELECT set_name, sha256(coalesce(array_to_string(tuple, '||'), '')) AS plain_hash, count(DISTINCT tuple) AS n_tuples,
       count(*) AS n_rows
FROM (
    SELECT 'product_text' AS set_name, [product_name, category] AS tuple FROM product_extracts WHERE product_id IS NOT NULL
    UNION ALL SELECT 'link_order', [customer_id, order_id, product_id] FROM order_extracts WHERE order_id IS NOT NULL
    UNION ALL SELECT 'link_return', [return_id, customer_id, order_id, product_id]
    FROM return_extracts WHERE return_id IS NOT NULL
)
GROUP BY ALL
HAVING n_tuples > 1
