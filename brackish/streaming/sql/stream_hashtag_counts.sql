SELECT posted_at::DATE - days_back::INTEGER AS window_start, hashtag, count(*) AS n_posts
FROM microblog_posts JOIN {{hashtag_uses}} AS uses USING (row_no), range(7) AS week(days_back)
WHERE posted_at IS NOT NULL
GROUP BY ALL
