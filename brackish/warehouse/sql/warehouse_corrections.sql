WITH corrections AS (
    SELECT waterbody AS wb_name, station AS st_name, try_cast(split_part(sensor, '-', 2) AS BIGINT) AS sns_id,
        try_cast(round(depth, 2) AS DECIMAL(8, 2)) AS dpt_value_mt, variable AS var_name, units AS u_name,
        "timestamp" AS mes_timestamp, last(round(value, 2)::DECIMAL(8, 2) ORDER BY file_id, line_no) AS new_value
    FROM (WITH readings AS MATERIALIZED {{load_reading_files}} FROM {{checked_readings}})
    WHERE len(faults) = 0 AND COLUMNS(['latitude', 'longitude', 'deployment_period', 'mooring']) IS NOT NULL
    GROUP BY ALL
), changed AS (
    SELECT wb_name, st_name, sns_id, dpt_value_mt, var_name, u_name, mes_timestamp, mes_value AS old_value, new_value,
        if(var_name = 'Dissolved Oxygen', CASE u_name WHEN 'percent saturation' THEN 75 END, NULL) AS low,
        if(var_name = 'Dissolved Oxygen', CASE u_name WHEN 'percent saturation' THEN 27 WHEN 'mg/L' THEN 3 END, NULL)
            AS hypoxic
    FROM {{wide_readings}}
    JOIN corrections USING (wb_name, st_name, sns_id, dpt_value_mt, var_name, u_name, mes_timestamp)
    WHERE mes_value IS DISTINCT FROM new_value
)
SELECT * EXCLUDE (low, hypoxic),
    if(old_value <= low, if(new_value <= low, 'revised', 'withdrawn'), if(new_value <= low, 'raised', 'none'))
        AS indicator_change,
    if(old_value <= hypoxic, if(new_value <= hypoxic, 'revised', 'withdrawn'),
        if(new_value <= hypoxic, 'raised', 'none')) AS alert_change
FROM changed
