WITH oxygen AS (
    SELECT *, year(mes_timestamp)::INTEGER AS reading_year,
        mes_value <= CASE u_name WHEN 'percent saturation' THEN 27 WHEN 'mg/L' THEN 3 END AS alerted
    FROM {{wide_readings}}
    WHERE var_name = 'Dissolved Oxygen'
)
SELECT
    CASE grouping(wb_name, st_name, reading_year)
        WHEN 0 THEN 'year' WHEN 1 THEN 'station' WHEN 3 THEN 'waterbody' ELSE 'all'
    END AS total_level,
    wb_name, st_name, reading_year, count(*) AS n_readings,
    count(*) FILTER (u_name = 'percent saturation' AND mes_value <= 75) AS n_indicators,
    count(*) FILTER (alerted) AS n_alerts,
    count(DISTINCT mes_timestamp::DATE) FILTER (alerted) AS alert_days
FROM oxygen
GROUP BY ROLLUP (wb_name, st_name, reading_year)
HAVING n_readings > 0
