SELECT f.source_name, f.load_ts, count(DISTINCT f.file_id) AS n_files,
       count(line_no) FILTER (problem IS NULL) AS n_raw,
       count(*) FILTER (problem = 'null_key') AS n_keyless,
       count(*) FILTER (problem <> 'null_key') AS n_malformed,
       count(DISTINCT business_key) FILTER (problem IS NULL) AS n_keys
FROM csv_files f LEFT JOIN judged_lines l ON l.file_id = f.file_id
GROUP BY ALL
