SELECT wb_name, st_name, sns_id, dpl_start_date, dpl_end_date,
    greatest(dpl_end_date - dpl_start_date + 1, 0) AS days_planned,
    count(*) AS n_rows,
    count(*) FILTER (NOT inside) AS n_outside,
    count(DISTINCT mes_timestamp::DATE) FILTER (inside AND mes_value IS NOT NULL) AS days_with_data,
    max(nullif(gap, 0)) // 1000000 AS longest_gap_s
FROM (
    SELECT *, mes_timestamp::DATE BETWEEN dpl_start_date AND dpl_end_date AS inside,
        epoch_us(mes_timestamp) - lag(epoch_us(mes_timestamp)) OVER stay AS gap
    FROM {{wide_readings}}
    WINDOW stay AS (PARTITION BY wb_name, st_name, sns_id, dpl_start_date, dpl_end_date ORDER BY mes_timestamp)
)
GROUP BY ALL
