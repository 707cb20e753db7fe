-- The alerts, without their ids.
SELECT wb_name, st_name, lc_latitude, lc_longitude, u_name, 'hypoxia' AS ind_type, mes_value AS ind_value_p,
    mes_timestamp AS ind_timestamp, 'algae bloom' AS al_type
FROM {{wide_readings}}
WHERE var_name = 'Dissolved Oxygen'
    AND mes_value <= CASE u_name WHEN 'percent saturation' THEN 27 WHEN 'mg/L' THEN 3 END
