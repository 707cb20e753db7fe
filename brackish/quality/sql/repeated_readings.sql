SELECT waterbody, station, sensor, depth, variable, units, "timestamp", count(*) AS n_rows,
    count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM readings
WHERE COLUMNS(['waterbody', 'station', 'sensor', 'depth', 'variable', 'units', 'timestamp']) IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
