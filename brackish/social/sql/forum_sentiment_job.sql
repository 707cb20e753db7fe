SELECT * EXCLUDE (row_no) FROM {{scored_matches}}
