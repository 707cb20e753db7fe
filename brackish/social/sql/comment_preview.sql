SELECT subset, row_number() OVER (PARTITION BY subset ORDER BY row_no) - 1 AS row_index, row_no, community, body
FROM (
    SELECT 'all' AS subset, * FROM forum_comments
    UNION ALL BY NAME SELECT 'keyword' AS subset, * FROM {{keyword_comments}}
)
QUALIFY row_index < 5 OR row_index = CASE subset WHEN 'all' THEN 11930 ELSE 129 END
