-- The last keyword match of each comment id, cleaned, scored and labelled.
WITH texts AS MATERIALIZED (
    SELECT row_no, id, community, clean_text AS text
    FROM {{keyword_comments}} AS matches JOIN {{clean_for_scoring}} AS cleaned USING (row_no)
    WHERE id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
)
SELECT row_no, id, community, text AS body, neg, neu, pos, compound,
    ['negative', 'neutral', 'positive'][sign(compound) + 2] AS type
FROM texts JOIN {{text_scores}} AS scores USING (row_no)
