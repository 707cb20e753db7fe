WITH totals AS (
    SELECT wb_name, dpt_value_mt, sum(mes_value) AS total, count(mes_value) AS n
    FROM {{wide_readings}}
    WHERE var_name = 'Temperature' AND year(mes_timestamp) = 2018
    GROUP BY ALL
), means AS {{rounded_means}}
SELECT dpt_value_mt, a.mean AS mean_first, b.mean AS mean_second,
    abs(a.mean - b.mean)::DECIMAL(8, 2) AS temp_difference,
    ['Shad Bay', 'same temperature', 'St Margaret Bay'][sign(a.mean - b.mean) + 2] AS higher_temp_in
FROM means AS a JOIN means AS b USING (dpt_value_mt)
WHERE a.wb_name = 'St. Margarets Bay' AND b.wb_name = 'Shad Bay'
ORDER BY dpt_value_mt DESC
