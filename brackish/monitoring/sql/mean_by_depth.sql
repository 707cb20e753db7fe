WITH totals AS (
    SELECT wb_name, year(mes_timestamp)::INTEGER AS reading_year, var_name, u_name, dpt_value_mt,
        sum(mes_value) AS total, count(mes_value) AS n
    FROM {{wide_readings}}
    WHERE mes_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT wb_name, reading_year, var_name, u_name, dpt_value_mt, n AS n_values, mean AS mean_value FROM {{rounded_means}}
