SELECT grouping(category) = 1 AS all_categories, grouping(order_month) = 1 AS all_months, category, order_month,
       count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0) AS revenue
FROM sales
GROUP BY CUBE (category, order_month)
