WITH texts AS MATERIALIZED (
    SELECT row_no, clean_text AS text
    FROM forum_comments JOIN {{clean_for_scoring}} AS cleaned USING (row_no)
    WHERE id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
), uses AS (
    SELECT DISTINCT row_no, compound, unnest(regexp_extract_all(text, '\p{L}+')) AS token
    FROM texts JOIN {{text_scores}} AS scores USING (row_no)
    WHERE compound != 0
), counts AS (
    SELECT token, count(*) FILTER (compound < 0) AS n_negative, count(*) FILTER (compound > 0) AS n_positive,
        count(*) AS n, sum(n_positive) OVER () / sum(n) OVER () AS usual
    FROM uses
    WHERE token NOT IN (SELECT token FROM sentiment_lexicon UNION SELECT token FROM stop_words)
    GROUP BY token
)
SELECT token, n_negative, n_positive, (n_positive - n * usual) / nullif(sqrt(n * usual * (1 - usual)), 0) AS leaning
FROM counts
