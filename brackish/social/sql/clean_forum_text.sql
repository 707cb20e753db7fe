WITH unquoted AS (
    SELECT row_no, replace({{lower_text}}, '&gt', ' ') AS text
    FROM (SELECT row_no, body AS text FROM {{keyword_comments}})
), plain AS (
    SELECT row_no, regexp_replace({{text_without_markup}}, 'u/[A-Za-z][A-Za-z0-9_-]+', '', 'g') AS text FROM unquoted
)
SELECT row_no, {{bare_words}} AS clean_text FROM plain
