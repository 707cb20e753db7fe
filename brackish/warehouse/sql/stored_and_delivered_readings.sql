SELECT * FROM readings
UNION ALL
SELECT * EXCLUDE (file_id, line_no) FROM {{load_reading_files}}
