WITH counted AS (
    FROM delivered WHERE business_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY record_source, business_key, load_ts)
), compared AS (
    SELECT record_source, row_id, true AS is_counted,
           masked_values = lag(masked_values) OVER (PARTITION BY record_source, business_key ORDER BY load_ts) AS is_same
    FROM counted
)
SELECT record_source, count(row_id) AS n_input, count(row_id) - count(business_key) AS n_quarantined,
       count(business_key) - count(is_counted) AS n_superseded, count(is_counted) - count(is_same) AS n_first,
       count(*) FILTER (is_same) AS n_unchanged, count(*) FILTER (NOT is_same) AS n_changed,
       n_first + n_changed AS n_satellite
FROM (SELECT DISTINCT source_name AS record_source FROM declared)
LEFT JOIN delivered USING (record_source)
LEFT JOIN compared USING (record_source, row_id)
GROUP BY record_source
