WITH sales_then AS (
    SELECT k.order_id, date_trunc('month', order_date)::DATE AS order_month, quantity * price AS amount
    FROM (SELECT order_id, TIMESTAMP '2025-07-29' AS cut FROM shop_orders) k
    ASOF JOIN counted_orders o ON o.order_id = k.order_id AND o.load_ts <= cut
    ASOF LEFT JOIN counted_products p ON p.product_id = o.product_id AND p.load_ts <= cut
)
SELECT order_month, count(*) FILTER (NOT is_now) AS n_orders_then, count(*) FILTER (is_now) AS n_orders_now,
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM sales_then)) AS n_new,
       coalesce(sum(amount) FILTER (NOT is_now), 0) AS revenue_then, coalesce(sum(amount) FILTER (is_now), 0) AS revenue_now
FROM (SELECT false AS is_now, * FROM sales_then UNION ALL SELECT true, order_id, order_month, amount FROM sales)
GROUP BY order_month
