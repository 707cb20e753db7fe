-- Every word of the enclosing statement's `texts (row_no, text)`, with its adjusted valence if it has one.
WITH split AS (
    SELECT row_no, list_filter(
        list_transform(
            regexp_extract_all(text, '[^\t-\r\x85\p{Z}]+'),
            lambda piece: regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
        ),
        lambda piece: length(piece) >= 2
    ) AS pieces
    FROM texts
), words AS (
    SELECT row_no, word_no, {{lower_text}} AS token,
        regexp_matches(text, '\p{Lu}') AND NOT regexp_matches(text, '\p{Ll}') AS capitals
    FROM (SELECT row_no, generate_subscripts(pieces, 1)::INTEGER AS word_no, unnest(pieces) AS text FROM split)
), context AS (
    SELECT row_no, word_no, token, CASE kind WHEN 'valence' THEN valence END AS valence,
        capitals AND NOT bool_and(capitals) OVER post AS shouted,
        min(word_no) FILTER (token = 'but') OVER post AS turn,
        lag(kind, 1) OVER in_order AS kind_1, lag(kind, 2) OVER in_order AS kind_2, lag(kind, 3) OVER in_order AS kind_3
    FROM words LEFT JOIN sentiment_lexicon USING (token)
    WINDOW post AS (PARTITION BY row_no), in_order AS (PARTITION BY row_no ORDER BY word_no)
)
SELECT row_no, word_no, token,
    (valence + sign(valence) * (
        CASE WHEN shouted THEN 0.733 ELSE 0.0 END + 0.293 * (
            CASE kind_1 WHEN 'booster' THEN 1.0 WHEN 'dampener' THEN -1.0 ELSE 0.0 END
            + CASE kind_2 WHEN 'booster' THEN 0.95 WHEN 'dampener' THEN -0.95 ELSE 0.0 END
            + CASE kind_3 WHEN 'booster' THEN 0.9 WHEN 'dampener' THEN -0.9 ELSE 0.0 END
        )
    ))::DECIMAL(20, 5)
    * CASE kind_1 WHEN 'negation' THEN -0.74 ELSE 1.0 END
    * CASE kind_2 WHEN 'negation' THEN -0.74 ELSE 1.0 END
    * CASE kind_3 WHEN 'negation' THEN -0.74 ELSE 1.0 END
    * CASE WHEN word_no < turn THEN 0.5 WHEN word_no > turn THEN 1.5 ELSE 1.0 END AS adjusted
FROM context
