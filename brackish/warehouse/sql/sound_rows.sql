-- Staged rows under the warehouse's names and types.
SELECT waterbody AS wb_name, station AS st_name, try_cast(lease AS BIGINT) AS ls_id,
    try_cast(latitude AS DECIMAL(8, 5)) AS lc_latitude, try_cast(longitude AS DECIMAL(8, 5)) AS lc_longitude,
    mooring AS mo_type, deployment_start AS dpl_start_date, deployment_end AS dpl_end_date, sns_id, sns_name AS m_name,
    try_cast(round(depth, 2) AS DECIMAL(8, 2)) AS dpt_value_mt, variable AS var_name, units AS u_name,
    round(value, 2)::DECIMAL(8, 2) AS mes_value, "timestamp" AS mes_timestamp
FROM {{stage_readings}}
