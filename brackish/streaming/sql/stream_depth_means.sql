WITH totals AS (
    SELECT waterbody, depth, "timestamp"::DATE AS reading_date, sum(value) AS total, count(*) AS n
    FROM readings
    WHERE variable = 'Temperature' AND COLUMNS(['waterbody', 'depth', 'timestamp', 'value']) IS NOT NULL
    GROUP BY ALL
)
SELECT waterbody, depth, reading_date, n AS n_values, mean AS mean_value FROM {{rounded_means}}
