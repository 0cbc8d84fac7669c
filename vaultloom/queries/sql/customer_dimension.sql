SELECT customer_id, load_ts AS active_since, sha256(customer_id) AS customer_hk, customer_name, email, join_date,
       sha256(array_to_string(
           [coalesce(regexp_replace(v, '[\\|]', '\\\0', 'g'), '\N')
            FOR v IN [customer_id, customer_name, email, join_date::VARCHAR]],
           '||'
       )) AS record_hk,
       (lead(load_ts) OVER versions IS NULL)::INT AS current_ver,
       lead(load_ts::DATE, 1, DATE '9999-12-31') OVER versions AS expiry_date
FROM customer_versions
WINDOW versions AS (PARTITION BY customer_id ORDER BY load_ts)
