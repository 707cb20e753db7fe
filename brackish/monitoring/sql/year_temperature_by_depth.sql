WITH totals AS (
    SELECT wb_name, dpt_value_mt, year(mes_timestamp) AS reading_year, sum(mes_value) AS total, count(mes_value) AS n
    FROM {{wide_readings}}
    WHERE var_name = 'Temperature'
    GROUP BY ALL
), means AS {{rounded_means}}
SELECT wb_name, dpt_value_mt, a.mean AS mean_2018, b.mean AS mean_2022,
    abs(a.mean - b.mean)::DECIMAL(8, 2) AS temp_difference,
    ['2022', 'same temperature', '2018'][sign(a.mean - b.mean) + 2] AS higher_temp_in
FROM means AS a JOIN means AS b USING (wb_name, dpt_value_mt)
WHERE a.reading_year = 2018 AND b.reading_year = 2022
