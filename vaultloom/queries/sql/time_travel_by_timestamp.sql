SELECT customer_id, load_ts AS active_since, customer_name, email, join_date,
       (lead(load_ts) OVER versions IS NULL)::INT AS current_ver,
       lead(load_ts::DATE, 1, DATE '9999-12-31') OVER versions AS expiry_date
FROM customer_versions
WHERE load_ts <= TIMESTAMP '2025-07-29'
WINDOW versions AS (PARTITION BY customer_id ORDER BY load_ts)
