WITH fits AS (
    SELECT file_id, column_no, count(*) AS n,
           CASE WHEN bool_and(fits_int) THEN 'int' WHEN bool_and(fits_double) THEN 'double'
                WHEN bool_and(fits_date) THEN 'date' END AS narrowest
    FROM csv_cells WHERE cell IS NOT NULL GROUP BY file_id, column_no
)
SELECT file_id, column_no, column_name, coalesce(n, 0) AS n_values, coalesce(narrowest, 'string') AS inferred_type,
       declared_type, declared_type IS DISTINCT FROM inferred_type AS drifted
FROM (SELECT file_id, source_name, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_no
      FROM csv_files)
LEFT JOIN fits USING (file_id, column_no)
LEFT JOIN declared USING (source_name, column_name)
