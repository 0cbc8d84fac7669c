SELECT customer_id, load_ts AS active_since, if(load_ts >= TIMESTAMP '2025-12-01', 'inserted', 'closed') AS change_kind,
       email, join_date, (next_ts IS NULL)::INT AS current_ver, coalesce(next_ts::DATE, DATE '9999-12-31') AS expiry_date
FROM (SELECT *, lead(load_ts) OVER (PARTITION BY customer_id ORDER BY load_ts) AS next_ts FROM customer_versions)
WHERE coalesce(next_ts, load_ts) >= TIMESTAMP '2025-12-01'
