SELECT row_no, regexp_extract_all(description, '#([\p{L}\p{N}_]+)', 1) AS hashtags FROM microblog_posts
