WITH kept AS (
    SELECT waterbody, station, sensor, depth, variable, units, "timestamp", max(value) AS old_value, true AS known
    FROM readings
    GROUP BY ALL
), delivered AS (
    SELECT waterbody, station, sensor, depth, variable, units, "timestamp",
        last(value ORDER BY file_id, line_no) AS new_value
    FROM {{load_reading_files}}
    WHERE COLUMNS(['waterbody', 'station', 'sensor', 'depth', 'variable', 'units', 'timestamp']) IS NOT NULL
    GROUP BY ALL
)
SELECT waterbody, station, sensor, depth, variable, units, "timestamp", old_value, new_value,
    CASE
        WHEN known IS NULL THEN 'inserted'
        WHEN old_value IS NOT DISTINCT FROM new_value THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM delivered
LEFT JOIN kept USING (waterbody, station, sensor, depth, variable, units, "timestamp")
