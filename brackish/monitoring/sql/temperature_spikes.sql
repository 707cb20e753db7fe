WITH instants AS (
    SELECT waterbody, station, sensor, depth, "timestamp", max(value) AS value
    FROM readings
    WHERE variable = 'Temperature'
        AND COLUMNS(['waterbody', 'station', 'sensor', 'depth', 'timestamp', 'value']) IS NOT NULL
    GROUP BY ALL
)
SELECT *, median(value) OVER around AS local_median
FROM instants
WINDOW around AS (
    PARTITION BY waterbody, station, sensor, depth ORDER BY "timestamp" ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
)
QUALIFY count(*) OVER around = 5 AND abs(value - local_median) > 5
