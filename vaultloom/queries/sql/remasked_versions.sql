SELECT 'sat_customer' AS table_name, customer_id AS business_key, load_ts, sha256('policy2:' || email) AS masked_value
FROM customer_versions
UNION ALL
SELECT 'sat_return', return_id, load_ts, sha256('policy2:' || reason) FROM return_versions
