-- The rows of the enclosing statement's `totals`, with `total` over `n` rounded once to two places as `mean`.
SELECT *,
    (sign(total) * ((abs(total * 1000)::HUGEINT + 5 * n) // nullif(10 * n, 0))::BIGINT * 0.01)::DECIMAL(8, 2) AS mean
FROM totals
