WITH lowered AS (
    SELECT row_no, {{lower_text}} AS text
    FROM (SELECT row_no, description AS text FROM microblog_posts WHERE description IS NOT NULL)
), plain AS (
    SELECT row_no,
        replace({{text_without_markup}}, '&gt', ' ')
            .regexp_replace('#[\p{L}\p{N}_]+', '', 'g')
            .regexp_replace('@[A-Za-z][A-Za-z0-9_-]+', '', 'g') AS text
    FROM lowered
)
SELECT row_no, {{bare_words}} AS clean_text FROM plain
