SELECT DISTINCT wb_name, st_name, lc_latitude, lc_longitude
FROM {{sound_rows}}
WHERE wb_name IS NOT NULL AND st_name IS NOT NULL
