SELECT row_no, regexp_replace({{text_without_markup}}, {{emoji_pattern}}, ' ', 'g') AS clean_text
FROM (SELECT row_no, {{lower_text}} AS text FROM (SELECT row_no, body AS text FROM forum_comments))
