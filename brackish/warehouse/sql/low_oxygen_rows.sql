-- The indicators, without their ids.
SELECT wb_name, st_name, lc_latitude, lc_longitude, u_name, 'below avg DO' AS ind_type, mes_value AS ind_value_p,
    mes_timestamp AS ind_timestamp
FROM {{wide_readings}}
WHERE var_name = 'Dissolved Oxygen' AND u_name = 'percent saturation' AND mes_value <= 75
