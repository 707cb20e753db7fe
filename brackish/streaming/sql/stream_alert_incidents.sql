WITH marked AS (
    SELECT waterbody, station, "timestamp" AS taken_at,
        "timestamp" > lag("timestamp") OVER (PARTITION BY waterbody, station ORDER BY "timestamp") + INTERVAL 24 HOURS
            AS after_lull
    FROM {{hypoxic_readings}}
    WHERE COLUMNS(['waterbody', 'station', 'timestamp']) IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_lull) OVER (PARTITION BY waterbody, station ORDER BY taken_at) AS incident
    FROM marked
)
SELECT waterbody, station, min(taken_at) AS started_at, max(taken_at) AS ended_at, count(*) AS n_readings
FROM numbered
GROUP BY waterbody, station, incident
