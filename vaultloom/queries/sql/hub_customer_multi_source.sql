SELECT customer_id, sha256(customer_id) AS customer_hk, min(load_ts) AS load_ts,
       first(record_source ORDER BY load_ts, list_position(['customer', 'salesOrder', 'returnsRefunds'], record_source))
           AS record_source,
       min(load_ts) FILTER (record_source = 'customer') AS described_ts
FROM delivered
WHERE business_key IS NOT NULL AND customer_id IS NOT NULL
GROUP BY customer_id
