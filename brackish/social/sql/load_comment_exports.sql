SELECT * EXCLUDE (record_no) FROM {{exported_comments}}
