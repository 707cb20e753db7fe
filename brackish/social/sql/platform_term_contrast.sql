WITH corpus AS MATERIALIZED (
    SELECT 'forum' AS row_no, clean_text FROM {{clean_forum_text}}
    UNION ALL SELECT 'microblog', clean_text FROM {{clean_microblog_text}}
), both_sides AS (
    SELECT term, count(*) FILTER (row_no = 'forum') AS n_forum, count(*) FILTER (row_no = 'microblog') AS n_microblog
    FROM {{corpus_terms}}
    WHERE term IS NOT NULL
    GROUP BY term
)
SELECT *, ((n_forum + 1) / sum(n_forum + 1) OVER ()) / ((n_microblog + 1) / sum(n_microblog + 1) OVER ()) AS ratio
FROM both_sides
