WITH counts AS (
    SELECT 'readings' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM readings
    UNION ALL BY NAME SELECT 'forum_comments' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM forum_comments
    UNION ALL BY NAME SELECT 'microblog_posts' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM microblog_posts
    UNION ALL BY NAME SELECT 'roster_lines' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM roster_lines
)
SELECT table_name, column_name, ordinal_position::INTEGER AS column_no,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
        AS data_type,
    n_rows, non_null
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE non_null)
JOIN information_schema.columns USING (table_name, column_name)
