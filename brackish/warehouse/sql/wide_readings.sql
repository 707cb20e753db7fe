SELECT wb_name, st_name, lc_latitude, lc_longitude, mo_type, dpl_start_date, dpl_end_date, sns_id, sensor.m_name,
    dpt_value_mt, var_name, u_name, mes_value, mes_timestamp
FROM {{measured_rows}} AS measured
JOIN {{sensor_models}} AS sensor USING (sns_id)
