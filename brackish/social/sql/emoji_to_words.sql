WITH wordings AS (
    SELECT map(
        list(emoji),
        list(array_to_string(regexp_extract_all(translate(name, ',:', ''), '[^\t-\r\x85\p{Z}]+'), '_'))
    ) AS wording
    FROM emoji_names
), cut AS (
    SELECT row_no, description, regexp_extract_all(description, {{emoji_pattern}} || '|[\s\S]') AS pieces
    FROM microblog_posts
)
SELECT row_no,
    array_to_string(list_transform(pieces, lambda piece: coalesce(wording[piece], piece)), '') AS worded_text,
    regexp_replace(worded_text, '[^\x00-\x7F]', '', 'g') AS ascii_text
FROM cut, wordings
