-- The four scores of the enclosing statement's `texts (row_no, text)`.
WITH sums AS (
    SELECT row_no, coalesce(sum(adjusted), 0) AS balance,
        coalesce(sum(adjusted + 1) FILTER (adjusted > 0), 0) AS good,
        coalesce(sum(1 - adjusted) FILTER (adjusted < 0), 0) AS bad,
        count(*) FILTER (coalesce(adjusted, 0) = 0) AS plain
    FROM {{judged_words}}
    GROUP BY row_no
), weights AS (
    SELECT row_no, text, len(regexp_extract_all(text, '\?')) AS questions,
        least(len(regexp_extract_all(text, '!')), 4) * 0.292
            + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN questions * 0.18 ELSE 0 END AS emphasis,
        (balance + sign(balance) * emphasis)::DOUBLE AS strength,
        list_transform(
            [bad + if(bad > good, emphasis, 0), plain, good + if(good > bad, emphasis, 0)],
            lambda weight: (weight * 1000000000000)::HUGEINT
        ) AS parts
    FROM texts LEFT JOIN sums USING (row_no)
), shares AS (
    SELECT *, CASE WHEN text IS NOT NULL THEN 0 END AS wordless,
        list_transform(parts, lambda part: (2000 * part + list_sum(parts)) // (2 * list_sum(parts)) / 1000) AS share
    FROM weights
)
SELECT row_no, coalesce(share[1], wordless) AS neg, coalesce(share[2], wordless) AS neu,
    coalesce(share[3], wordless) AS pos,
    coalesce(round(strength / sqrt(strength * strength + 15), 4), wordless) AS compound
FROM shares
