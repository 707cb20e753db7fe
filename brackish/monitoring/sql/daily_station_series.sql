WITH days AS (
    SELECT waterbody, station, variable, units, depth, "timestamp"::DATE AS reading_date,
        count(*) AS n, min(value) AS min_value, max(value) AS max_value, sum(value) AS total
    FROM readings
    WHERE COLUMNS(['waterbody', 'station', 'variable', 'units', 'depth', 'timestamp', 'value']) IS NOT NULL
    GROUP BY ALL
), daily AS (
    WITH totals AS (FROM days) FROM {{rounded_means}}
), totals AS (
    SELECT waterbody, station, variable, units, depth, reading_date, n AS n_values, min_value, max_value,
        mean AS mean_value, sum(daily.total) OVER week AS total, sum(daily.n) OVER week AS n
    FROM daily
    WINDOW week AS (
        PARTITION BY waterbody, station, variable, units, depth ORDER BY reading_date RANGE INTERVAL 6 DAYS PRECEDING
    )
)
SELECT * EXCLUDE (total, n, mean), mean AS mean_7d FROM {{rounded_means}}
