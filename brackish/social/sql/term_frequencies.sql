WITH corpus AS MATERIALIZED {{clean_forum_text}}
SELECT term, count(*) AS n, count(DISTINCT row_no) AS n_posts FROM {{corpus_terms}} WHERE term IS NOT NULL GROUP BY term
