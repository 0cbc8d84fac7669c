SELECT customer_id, load_ts, customer_name, email, join_date, sha256(customer_id) AS customer_hk,
       sha256(concat_ws('||', customer_name, coalesce(email, '\N'), coalesce(join_date::VARCHAR, '\N'))) AS hash_diff
FROM customer_versions
