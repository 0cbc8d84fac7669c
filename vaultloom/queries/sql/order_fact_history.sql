WITH instants AS (
    SELECT l.*, load_ts AS active_since FROM order_links l
    UNION SELECT l.*, v.load_ts FROM order_links l JOIN order_versions v ON v.order_id = l.order_id
    UNION SELECT l.*, v.load_ts FROM order_links l JOIN customer_versions v ON v.customer_id = l.customer_id
    UNION SELECT l.*, v.load_ts FROM order_links l JOIN product_versions v ON v.product_id = l.product_id
), changes AS (
    SELECT i.order_id, i.customer_id, i.product_id, active_since, order_date, quantity, email, category, price
    FROM (FROM instants WHERE active_since >= load_ts) i
    ASOF JOIN counted_orders o ON o.order_id = i.order_id AND o.load_ts <= active_since
    ASOF JOIN counted_customers c ON c.customer_id = i.customer_id AND c.load_ts <= active_since
    ASOF JOIN counted_products p ON p.product_id = i.product_id AND p.load_ts <= active_since
    QUALIFY (order_date, quantity, email, category, price)
        IS DISTINCT FROM lag((order_date, quantity, email, category, price))
        OVER (PARTITION BY i.order_id, i.customer_id, i.product_id ORDER BY active_since)
)
SELECT *, (lead(active_since) OVER versions IS NULL)::INT AS current_ver,
       lead(active_since::DATE, 1, DATE '9999-12-31') OVER versions AS expiry_date
FROM changes
WINDOW versions AS (PARTITION BY order_id, customer_id, product_id ORDER BY active_since)
