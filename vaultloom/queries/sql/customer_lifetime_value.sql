SELECT customer_id, join_date, coalesce(o.n, 0) AS n_orders, coalesce(o.n_products, 0) AS n_products, first_order,
       last_order, coalesce(o.amount, 0) AS revenue, coalesce(r.n, 0) AS n_returns, coalesce(r.amount, 0) AS refunds
FROM customers
LEFT JOIN (
    SELECT customer_id, count(*) AS n, count(DISTINCT product_id) AS n_products, min(order_date) AS first_order,
           max(order_date) AS last_order, sum(amount) AS amount
    FROM sales GROUP BY ALL
) o USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS n, sum(refund_amount) AS amount FROM shop_returns GROUP BY ALL) r
    USING (customer_id)
