WITH instants AS (
    SELECT waterbody, station, sensor, depth, variable, units, "timestamp" AS start_at, max(value) AS start_value
    FROM readings
    WHERE COLUMNS(['waterbody', 'station', 'sensor', 'depth', 'variable', 'units', 'timestamp', 'value']) IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lead(start_at) OVER series AS end_at, lead(start_value) OVER series AS end_value
    FROM instants
    WINDOW series AS (PARTITION BY waterbody, station, sensor, depth, variable, units ORDER BY start_at)
), hours AS (
    SELECT *, hour_at > start_at AS interpolated, epoch_us(end_at) - epoch_us(start_at) AS span,
        (start_value * 1000)::HUGEINT * (epoch_us(end_at) - epoch_us(hour_at))
            + (end_value * 1000)::HUGEINT * (epoch_us(hour_at) - epoch_us(start_at)) AS weighted
    FROM (SELECT *, date_trunc('hour', start_at) + to_hours(unnest(range(7))) AS hour_at FROM steps)
    WHERE hour_at = start_at OR (hour_at > start_at AND hour_at < end_at AND end_at <= start_at + INTERVAL 6 HOUR)
)
SELECT waterbody, station, sensor, depth, variable, units, hour_at,
    if(interpolated, sign(weighted) * ((2 * abs(weighted) + span) // (2 * span))::INTEGER * 0.001, start_value)
        ::DECIMAL(8, 3) AS value,
    interpolated
FROM hours
