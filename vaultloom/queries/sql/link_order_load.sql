SELECT customer_id, order_id, product_id,
       sha256(array_to_string(
           [coalesce(regexp_replace(k, '[\\|]', '\\\0', 'g'), '\N') FOR k IN [customer_id, order_id, product_id]], '||'
       )) AS link_hk,
       sha256(customer_id) AS customer_hk, sha256(order_id) AS order_hk, sha256(product_id) AS product_hk, load_ts,
       'salesOrder' AS record_source
FROM order_links
