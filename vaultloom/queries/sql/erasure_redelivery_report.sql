SELECT customer_id, record_source, requested_at, count(*) AS n_rows, max(arrived_at) AS last_arrived_at
FROM delivered
JOIN (
    SELECT customer_id, min(requested_at) AS requested_at FROM privacy_requests WHERE request_kind = 'delete' GROUP BY ALL
) USING (customer_id)
WHERE arrived_at > requested_at
GROUP BY ALL
