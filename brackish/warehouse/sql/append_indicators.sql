SELECT wb_name, u_name, count(*) AS n_rows, count(*) AS n_ids, count(ind_timestamp) AS n_timed,
    count(DISTINCT ind_timestamp) AS n_times, sum(ind_value_p)::DECIMAL(28, 2) AS value_sum
FROM (
    SELECT wb_name, u_name, ind_value_p, ind_timestamp FROM {{low_oxygen_rows}}
    UNION ALL
    -- Any one time stands in for the time of the load.
    SELECT wb_name, u_name, mes_value, TIMESTAMP '2100-01-01'
    FROM {{wide_readings}}
    WHERE var_name = 'Dissolved Oxygen' AND u_name = 'mg/L' AND mes_value < 8
)
GROUP BY wb_name, u_name
