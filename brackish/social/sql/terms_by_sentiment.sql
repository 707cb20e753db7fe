WITH corpus AS MATERIALIZED {{clean_forum_text}}, typed AS (
    SELECT type, term, count(*) AS n
    FROM {{corpus_terms}} AS terms JOIN {{scored_matches}} AS scored USING (row_no)
    WHERE term IS NOT NULL
    GROUP BY ALL
)
SELECT type, term, row_number() OVER (PARTITION BY type ORDER BY n DESC, term)::INTEGER AS term_rank, n,
    n / sum(n) OVER (PARTITION BY term) AS share
FROM typed
QUALIFY term_rank <= 100
