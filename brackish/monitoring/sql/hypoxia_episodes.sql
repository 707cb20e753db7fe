WITH instants AS (
    SELECT waterbody, station, sensor, depth, units, "timestamp" AS taken_at, min(value) AS lowest
    FROM readings
    WHERE variable = 'Dissolved Oxygen' AND units IN ('percent saturation', 'mg/L')
        AND COLUMNS(['waterbody', 'station', 'sensor', 'depth', 'timestamp', 'value']) IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, round(lowest, 2) <= CASE units WHEN 'mg/L' THEN 3 ELSE 27 END AS hypoxic,
        taken_at > lag(taken_at) OVER series + INTERVAL 24 HOURS AS after_silence
    FROM instants
    WINDOW series AS (PARTITION BY waterbody, station, sensor, depth, units ORDER BY taken_at)
), numbered AS (
    SELECT *, count(*) FILTER (NOT hypoxic OR after_silence) OVER so_far AS episode
    FROM judged
    WINDOW so_far AS (PARTITION BY waterbody, station, sensor, depth, units ORDER BY taken_at)
)
SELECT waterbody, station, sensor, depth, units, min(taken_at) AS started_at, max(taken_at) AS ended_at,
    count(*) AS n_instants, min(lowest) AS min_value
FROM numbered
WHERE hypoxic
GROUP BY waterbody, station, sensor, depth, units, episode
