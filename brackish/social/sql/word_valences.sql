WITH texts AS (SELECT row_no, description AS text FROM microblog_posts)
SELECT row_no, word_no, token, adjusted::DOUBLE AS adjusted FROM {{judged_words}} WHERE adjusted IS NOT NULL
