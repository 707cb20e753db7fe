SELECT ls_id, wb_name, st_name, count(*) OVER (PARTITION BY ls_id) AS n_stations
FROM (SELECT DISTINCT ls_id, wb_name, st_name FROM {{sound_rows}})
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ls_id ORDER BY wb_name, st_name) = 1
