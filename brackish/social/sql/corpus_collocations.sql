WITH terms AS {{corpus_terms}}, counts AS (
    SELECT term, count(*) AS occurrences FROM terms GROUP BY term
), pairs AS (
    SELECT first_word, second_word, count(*) AS n
    FROM (SELECT term AS first_word, lead(term) OVER (PARTITION BY row_no ORDER BY word_no) AS second_word FROM terms)
    GROUP BY ALL
), figures AS MATERIALIZED (
    SELECT pairs.*, x.occurrences AS a, y.occurrences AS b, (SELECT count(term) FROM terms) AS total
    FROM pairs JOIN counts AS x ON x.term = first_word JOIN counts AS y ON y.term = second_word
)
SELECT first_word, second_word, n,
    2 * list_sum(list_transform(
        [
            [1, n, a, n / a], [1, b - n, total - a, (b - n) / (total - a)],
            [-1, n, a, b / total], [-1, b - n, total - a, b / total]
        ],
        lambda p: p[1] * (p[2] * ln(greatest(p[4], 1e-10)) + (p[3] - p[2]) * ln(greatest(1 - p[4], 1e-10)))
    )) AS score
FROM figures
WHERE greatest(a, b) < total AND score > 30
