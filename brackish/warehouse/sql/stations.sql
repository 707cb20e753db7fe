SELECT DISTINCT wb_name, st_name FROM {{sound_rows}} WHERE wb_name IS NOT NULL
