SELECT row_number() OVER (ORDER BY load_ts) - 1 AS table_version, load_ts AS committed_at,
       if(table_version = 0, 'WRITE', 'MERGE') AS operation, n_source_rows, n_inserted,
       (sum(n_inserted) OVER (ORDER BY load_ts))::BIGINT AS n_total
FROM (SELECT load_ts, count(*) AS n_inserted FROM customer_versions GROUP BY ALL)
JOIN (SELECT load_ts, count(*) AS n_source_rows FROM counted_customers GROUP BY ALL) USING (load_ts)
