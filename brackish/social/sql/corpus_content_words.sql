-- The content words of the enclosing statement's `corpus (row_no, clean_text)`.
WITH tokens AS (
    SELECT row_no, generate_subscripts(pieces, 1)::INTEGER AS word_no, unnest(pieces) AS token
    FROM (SELECT row_no, regexp_extract_all(clean_text, '[^\t-\r\x85\p{Z}]+') AS pieces FROM corpus)
), tagged AS (
    SELECT row_no, word_no, token, coalesce(tag, if(regexp_full_match(token, '\p{N}+'), 'NUM', 'NOUN')) AS tag
    FROM tokens LEFT JOIN word_tags USING (token)
)
SELECT * FROM tagged WHERE tag IN ('ADJ', 'NOUN', 'PROPN')
