SELECT order_id, load_ts, customer_id, product_id, order_date, quantity, sha256(order_id) AS order_hk,
       sha256(array_to_string(
           [coalesce(regexp_replace(v, '[\\|]', '\\\0', 'g'), '\N')
            FOR v IN [customer_id, product_id, order_date::VARCHAR, quantity::VARCHAR]],
           '||'
       )) AS hash_diff
FROM order_versions
