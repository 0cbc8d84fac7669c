SELECT customer_id, load_ts, customer_name, email, join_date,
       lead(load_ts) OVER (PARTITION BY customer_id ORDER BY load_ts) AS next_load_ts
FROM customer_versions
