SELECT order_date, count(*) AS n_orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*) FILTER (quantity = 0) AS n_cancelled
FROM shop_orders
GROUP BY order_date
