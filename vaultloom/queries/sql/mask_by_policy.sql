SELECT row_id, load_ts, sha256('export:' || customer_id) AS customer_id, customer_name, email,
       sha256(join_date::VARCHAR) AS join_date
FROM masked_customers
