SELECT order_id, load_ts AS effective_from, customer_id, product_id,
       lead(load_ts) OVER (PARTITION BY order_id ORDER BY load_ts) AS effective_to, effective_to IS NULL AS is_current
FROM (
    FROM counted_orders
    QUALIFY (customer_id, product_id)
        IS DISTINCT FROM lag((customer_id, product_id)) OVER (PARTITION BY order_id ORDER BY load_ts)
)
