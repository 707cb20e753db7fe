WITH scored AS {{scored_matches}},
totals AS (SELECT sum(compound::DECIMAL(5, 4)) AS total, count(*) AS n_all FROM scored)
SELECT type, count(*) AS n, count(*) / n_all AS share,
    sign(total) * ((abs(total * 10000)::HUGEINT + 50 * n_all) // (100 * n_all)) / 100 AS overall_mean
FROM scored, totals
GROUP BY type, total, n_all
ORDER BY type
