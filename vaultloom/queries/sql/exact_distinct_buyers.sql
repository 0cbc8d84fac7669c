SELECT category, order_month, count(*) AS n_orders, count(DISTINCT customer_id) AS n_buyers
FROM sales
WHERE is_known_product AND customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY category, ROLLUP (order_month)
