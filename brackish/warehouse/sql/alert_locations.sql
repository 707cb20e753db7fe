SELECT wb_name, st_name, lc_latitude, lc_longitude, al_type AS alert, ind_type AS indicant, ind_value_p AS value,
    ind_timestamp AS alert_time
FROM {{bloom_alert_rows}}
