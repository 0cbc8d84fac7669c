SELECT file_id, line_no, source_name, problem, problem_column AS column_name
FROM judged_lines
WHERE problem IS NOT NULL
