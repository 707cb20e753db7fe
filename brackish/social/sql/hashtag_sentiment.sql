SELECT hashtag, count(*) AS n_posts, count(*) FILTER (compound < 0) AS n_negative,
    count(*) FILTER (compound > 0) AS n_positive, avg(compound::DECIMAL(5, 4)) AS mean_compound
FROM {{hashtag_uses}} AS uses JOIN {{sentiment_scores}} AS scores USING (row_no)
GROUP BY hashtag
