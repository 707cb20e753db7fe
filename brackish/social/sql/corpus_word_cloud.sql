WITH parts AS (
    SELECT term, 1 AS n FROM {{corpus_terms}} WHERE term IS NOT NULL
    UNION ALL
    SELECT unnest([first_word || ' ' || second_word, first_word, second_word]), unnest([n, -n, -n])
    FROM {{corpus_collocations}}
)
SELECT term, row_number() OVER (ORDER BY n DESC, term)::INTEGER AS term_rank, n, n / max(n) OVER () AS weight
FROM (SELECT term, sum(n)::BIGINT AS n FROM parts GROUP BY term)
WHERE n > 0
QUALIFY term_rank <= 100
