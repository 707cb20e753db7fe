-- Each post's hashtags, once and in lower case.
SELECT DISTINCT row_no, {{lower_text}} AS hashtag FROM (SELECT row_no, unnest(hashtags) AS text FROM {{post_hashtags}})
