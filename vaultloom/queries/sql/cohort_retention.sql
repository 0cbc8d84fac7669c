SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS n_active, n_active / cohort_size AS retention
FROM (
    SELECT customer_id, date_trunc('month', join_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers
)
JOIN shop_orders USING (customer_id)
WHERE order_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
