SELECT record_source, load_ts, count(*) AS n_rows, count(*) - count(business_key) AS n_keyless,
       count(*) FILTER (arrived_at > load_ts + INTERVAL 24 HOURS) AS n_late, count(DISTINCT business_key) AS n_keys,
       count(business_key) - count(DISTINCT (business_key, clear_values)) FILTER (business_key IS NOT NULL) AS n_repeats,
       count(DISTINCT business_key) FILTER (clear_values <> least_values) AS n_conflicts
FROM (SELECT *, min(clear_values) OVER (PARTITION BY record_source, load_ts, business_key) AS least_values FROM delivered)
GROUP BY record_source, load_ts
