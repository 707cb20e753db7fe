SELECT * FROM {{wide_readings}}
WHERE wb_name = 'St. Margarets Bay' AND var_name = 'Temperature' AND year(mes_timestamp) = 2018
