SELECT nullif(translate(trim(reason, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS reason_key,
       count(*) AS n_returns, count(*) - count(refund_amount) AS n_pending, coalesce(sum(refund_amount), 0) AS refunds,
       median(return_date - order_date) AS median_days
FROM shop_returns LEFT JOIN shop_orders USING (order_id)
GROUP BY reason_key
