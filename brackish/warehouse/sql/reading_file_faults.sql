SELECT file_id, line_no, fault, column_name, line, count(*) OVER (PARTITION BY file_id) AS lines_rejected
FROM {{checked_lines}}
QUALIFY fault IS NOT NULL
