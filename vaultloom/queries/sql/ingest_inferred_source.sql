WITH found AS (
    FROM (SELECT DISTINCT source_name, unnest(header) AS column_name FROM csv_files) WHERE column_name <> ''
),
fits AS (
    SELECT source_name, column_name,
           CASE WHEN source_name = 'customer' AND column_name IN ('CustomerName', 'Email') THEN 'string'
                WHEN bool_and(fits_int) THEN 'int' WHEN bool_and(fits_double) THEN 'double'
                WHEN bool_and(fits_date) THEN 'date' END AS narrowest
    FROM csv_cells WHERE cell IS NOT NULL AND column_no = list_position(header, column_name)
    GROUP BY source_name, column_name
),
stored AS (
    SELECT source_name, column_name, coalesce(narrowest, 'string') AS stored_type, line_no, business_key,
           CASE WHEN business_key IS NULL THEN NULL
                WHEN (source_name, column_name) = ('customer', 'CustomerName') THEN 'REDACTED'
                WHEN narrowest IN ('int', 'double') THEN (try_cast(cells[column_name] AS DOUBLE) + 0)::VARCHAR
                ELSE cells[column_name] END AS cell
    FROM found LEFT JOIN fits USING (source_name, column_name) LEFT JOIN judged_lines USING (source_name)
)
SELECT source_name, column_name, stored_type, count(business_key) AS n_rows, count(cell) AS n_values,
       count(DISTINCT cell) AS n_distinct, count(line_no) - count(business_key) AS n_quarantined
FROM stored GROUP BY source_name, column_name, stored_type
