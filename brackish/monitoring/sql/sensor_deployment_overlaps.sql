WITH stays AS (
    SELECT DISTINCT sns_id, wb_name, st_name, dpl_start_date, dpl_end_date
    FROM {{wide_readings}}
    WHERE dpl_start_date <= dpl_end_date
), shared_days AS (
    SELECT a.*, b AS other, unnest(generate_series(
        greatest(a.dpl_start_date, b.dpl_start_date), least(a.dpl_end_date, b.dpl_end_date), INTERVAL 1 DAY
    )) AS shared_day
    FROM stays AS a
    JOIN stays AS b ON a.sns_id = b.sns_id AND (a.wb_name <> b.wb_name OR a.st_name <> b.st_name)
)
SELECT sns_id, wb_name, st_name, dpl_start_date, dpl_end_date, count(DISTINCT other) AS n_clashes,
    count(DISTINCT shared_day) AS days_in_doubt
FROM shared_days
GROUP BY ALL
