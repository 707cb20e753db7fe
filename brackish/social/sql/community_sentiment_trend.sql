WITH texts AS MATERIALIZED (
    SELECT row_no, community, created_at, clean_text AS text
    FROM forum_comments JOIN {{clean_for_scoring}} AS cleaned USING (row_no)
    WHERE id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id) AND body IS NOT NULL AND created_at IS NOT NULL
)
SELECT community, date_trunc('month', created_at)::DATE AS month_start,
    count(*) FILTER (compound < 0) AS n_negative, count(*) FILTER (compound = 0) AS n_neutral,
    count(*) FILTER (compound > 0) AS n_positive, avg(compound::DECIMAL(5, 4)) AS mean_compound,
    count(*) FILTER (row_no IN (SELECT row_no FROM {{keyword_comments}})) AS n_keyword
FROM texts JOIN {{text_scores}} AS scores USING (row_no)
GROUP BY community, month_start
