SELECT customer_id, record_source, business_key, count(row_id) AS n_rows, min(load_ts) AS first_load_ts,
       max(load_ts) AS last_load_ts
FROM (SELECT DISTINCT customer_id FROM privacy_requests WHERE request_kind = 'access' AND customer_id IS NOT NULL)
LEFT JOIN delivered USING (customer_id)
GROUP BY ALL
