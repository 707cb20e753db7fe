SELECT file_id, line_no, texts[1] AS waterbody, texts[2] AS station, texts[3] AS lease, latitude, longitude,
    texts[6] AS deployment_period, "timestamp", texts[8] AS sensor, depth, texts[10] AS variable, value,
    texts[12] AS units, texts[13] AS mooring
FROM {{checked_lines}}
QUALIFY count(fault) OVER (PARTITION BY file_id) = 0
