SELECT DISTINCT waterbody, station, sensor, depth, units, "timestamp" AS alert_time,
    round(value, 2)::DECIMAL(8, 2) AS value, 'algae bloom' AS alert
FROM {{hypoxic_readings}}
WHERE COLUMNS(['waterbody', 'station', 'timestamp']) IS NOT NULL
