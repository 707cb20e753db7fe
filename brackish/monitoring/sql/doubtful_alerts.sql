SELECT wb_name, st_name, count(*) AS n_alerts, count(*) FILTER (impossible) AS n_impossible,
    count(*) FILTER (out_of_water) AS n_out_of_water, count(*) FILTER (impossible OR out_of_water) AS n_doubtful
FROM (
    SELECT *, mes_value < 0 AS impossible,
        mes_timestamp::DATE NOT BETWEEN dpl_start_date AND dpl_end_date AS out_of_water
    FROM {{wide_readings}}
    WHERE var_name = 'Dissolved Oxygen'
        AND mes_value <= CASE u_name WHEN 'percent saturation' THEN 27 WHEN 'mg/L' THEN 3 END
)
GROUP BY ALL
