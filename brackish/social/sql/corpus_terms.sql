-- The content words of `corpus` other than numbers, with the term that each counts as; none for a stop word.
WITH listed AS (
    SELECT *, token IN (FROM stop_words) AS stopped
    FROM {{corpus_content_words}}
    WHERE NOT regexp_full_match(token, '\p{N}+')
)
SELECT row_no, word_no,
    CASE
        WHEN stopped THEN NULL
        WHEN token LIKE '%s' AND token NOT LIKE '%ss' AND token[:-2] IN (SELECT token FROM listed WHERE NOT stopped)
            THEN token[:-2]
        ELSE token
    END AS term
FROM listed
