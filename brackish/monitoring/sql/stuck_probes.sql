WITH instants AS (
    SELECT waterbody, station, sensor, depth, variable, units, "timestamp", max(value) AS value
    FROM readings
    WHERE COLUMNS(['waterbody', 'station', 'sensor', 'depth', 'variable', 'units', 'timestamp', 'value']) IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER series - row_number() OVER same_value AS run
    FROM instants
    WINDOW series AS (PARTITION BY waterbody, station, sensor, depth, variable, units ORDER BY "timestamp"),
        same_value AS (PARTITION BY waterbody, station, sensor, depth, variable, units, value ORDER BY "timestamp")
)
SELECT waterbody, station, sensor, depth, variable, units, min("timestamp") AS started_at, value,
    max("timestamp") AS ended_at, count(*) AS n_instants
FROM runs
GROUP BY waterbody, station, sensor, depth, variable, units, value, run
HAVING n_instants >= 8
