SELECT customer_id, if(is_nullified, NULL, customer_name) AS customer_name, if(is_nullified, NULL, email) AS email,
       join_date, load_ts
FROM customers
LEFT JOIN (
    SELECT customer_id, bool_or(request_kind = 'nullify') AS is_nullified, bool_or(request_kind = 'delete') AS is_deleted
    FROM privacy_requests GROUP BY ALL
) USING (customer_id)
WHERE is_deleted IS NOT TRUE
