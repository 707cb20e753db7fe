SELECT waterbody, station, nullif(lease, 'NA') AS lease, latitude, longitude,
    try_cast(split_part(deployment_period, ' to ', 1) AS DATE) AS deployment_start,
    try_cast(split_part(deployment_period, ' to ', 2) AS DATE) AS deployment_end,
    "timestamp",
    try_cast(split_part(sensor, '-', 2) AS BIGINT) AS sns_id,
    string_split(sensor, '-')[1] AS sns_name,
    depth, variable, value, units, mooring
FROM {{checked_readings}}
WHERE len(faults) = 0
