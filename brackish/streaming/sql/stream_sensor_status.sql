SELECT sensor, variable, units, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
    last(value ORDER BY "timestamp", value, station) AS latest_value,
    last(station ORDER BY "timestamp", value, station) AS latest_station, count(*) AS n_rows
FROM readings
WHERE COLUMNS(['sensor', 'variable', 'units', 'station', 'timestamp', 'value']) IS NOT NULL
GROUP BY ALL
