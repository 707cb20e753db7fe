SELECT list_id, min(line_no) AS first_line_no, line, count(*) AS n
FROM (
    SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY line_no)
        - row_number() OVER (PARTITION BY list_id, line ORDER BY line_no) AS run
    FROM roster_lines
)
GROUP BY list_id, line, run
HAVING n > 1
