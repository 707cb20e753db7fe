WITH texts AS (SELECT row_no, description AS text FROM microblog_posts) FROM {{text_scores}}
