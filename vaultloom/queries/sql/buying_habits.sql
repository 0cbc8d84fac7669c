SELECT customer_id, (DATE '2025-12-31' - max(order_date))::INT AS recency_days, count(*) AS n_orders,
       coalesce(sum(amount), 0) AS revenue
FROM sales SEMI JOIN customers USING (customer_id)
WHERE year(order_date) = 2025
GROUP BY customer_id
