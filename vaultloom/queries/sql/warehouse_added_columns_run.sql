WITH added AS (
    FROM (SELECT DISTINCT source_name, unnest(header) AS column_name FROM csv_files)
    ANTI JOIN declared USING (source_name, column_name)
    WHERE column_name <> ''
)
SELECT source_name, file_id, line_no, column_name,
       -- Another spelling of a masked column gets its mask.
       CASE if(source_name = 'customer', regexp_replace(lower(column_name), '[^\pL\pN]', '', 'g'), '')
           WHEN 'email' THEN sha256(cells[column_name]) WHEN 'customername' THEN 'REDACTED' ELSE cells[column_name]
       END AS column_value,
       business_key, if(source_name = 'customer', sha256(cells['Email']), NULL) AS email
FROM judged_lines JOIN added USING (source_name)
WHERE problem IS NULL
