SELECT DISTINCT wb_name, st_name, lc_latitude, lc_longitude, mo_type, dpl_start_date, dpl_end_date
FROM {{sound_rows}}
WHERE COLUMNS(['wb_name', 'st_name', 'lc_latitude', 'lc_longitude', 'mo_type']) IS NOT NULL
