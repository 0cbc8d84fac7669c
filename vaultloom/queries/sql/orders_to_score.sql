-- The orders since September, whether they came back, and the earlier return rate of their category.
WITH labelled AS (
    SELECT order_id, order_date, category, EXISTS (FROM shop_returns r WHERE r.order_id = s.order_id)::INT AS returned
    FROM sales s
)
SELECT order_id, order_date, returned,
       coalesce(
           avg(returned) FILTER (order_date < DATE '2025-09-01') OVER (PARTITION BY category),
           avg(returned) FILTER (order_date < DATE '2025-09-01') OVER ()
       ) AS category_rate
FROM labelled
QUALIFY order_date >= DATE '2025-09-01'
