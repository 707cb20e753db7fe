WITH totals AS (
    SELECT wb_name, st_name, mes_timestamp::DATE AS reading_date, dpt_value_mt AS depth,
        sum(mes_value) AS total, count(*) AS n
    FROM {{wide_readings}}
    WHERE var_name = 'Temperature' AND mes_value IS NOT NULL AND mes_timestamp IS NOT NULL
    GROUP BY ALL
), layers AS (
    SELECT *,
        abs((lead(mean) OVER down - mean) * 100)::BIGINT / ((lead(depth) OVER down - depth) * 100)::BIGINT AS gradient
    FROM {{rounded_means}}
    WINDOW down AS (PARTITION BY wb_name, st_name, reading_date ORDER BY depth)
)
SELECT wb_name, st_name, reading_date, count(*) AS n_depths, min(depth) AS top_depth, max(depth) AS bottom_depth,
    (arg_min(mean, depth) - arg_max(mean, depth))::DECIMAL(8, 2) AS temp_drop,
    first(depth ORDER BY gradient DESC NULLS LAST, depth) AS step_depth
FROM layers
GROUP BY ALL
HAVING n_depths > 1
