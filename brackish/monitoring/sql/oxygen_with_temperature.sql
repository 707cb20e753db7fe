WITH usable AS (
    FROM readings WHERE COLUMNS(['waterbody', 'station', 'depth', 'timestamp', 'value']) IS NOT NULL
), temperatures AS (
    SELECT waterbody, station, depth, "timestamp" AS taken_at, max(value) AS degrees
    FROM usable
    WHERE variable = 'Temperature'
    GROUP BY ALL
)
SELECT o.waterbody, o.station, o.depth, "timestamp", units, value AS oxygen,
    CASE WHEN taken_at >= "timestamp" - INTERVAL 6 HOURS THEN degrees END AS temperature,
    CASE WHEN taken_at >= "timestamp" - INTERVAL 6 HOURS THEN taken_at END AS temperature_at
FROM usable AS o
ASOF LEFT JOIN temperatures AS t
    ON o.waterbody = t.waterbody AND o.station = t.station AND o.depth = t.depth AND "timestamp" >= taken_at
WHERE variable = 'Dissolved Oxygen'
