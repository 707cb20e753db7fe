SELECT wb_name, st_name, sns_id, dpl_start_date, dpl_end_date, lag(mes_timestamp) OVER stay AS paused_at,
    mes_timestamp AS resumed_at, (epoch_us(resumed_at) - epoch_us(paused_at)) // 1000000 AS pause_s
FROM {{wide_readings}}
WHERE mes_timestamp IS NOT NULL
WINDOW stay AS (PARTITION BY wb_name, st_name, sns_id, dpl_start_date, dpl_end_date ORDER BY mes_timestamp)
QUALIFY resumed_at > paused_at + INTERVAL 24 HOUR
