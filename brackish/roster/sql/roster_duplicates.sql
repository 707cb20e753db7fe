SELECT list_id, clean_line, count(*) AS n, min(line_no) AS first_line_no FROM {{parse_roster}} GROUP BY ALL HAVING n > 1
