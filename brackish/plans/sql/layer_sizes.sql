-- The rows of every table in the three layers that the readings give.
SELECT 'source' AS layer, 'readings' AS table_name, count(*) AS n_rows FROM readings
UNION ALL SELECT 'transformed', 'readings', count(*) FROM {{stage_readings}}
UNION ALL SELECT 'transformed', 'quarantine', count(*) FROM {{checked_readings}} WHERE len(faults) > 0
UNION ALL SELECT 'destination', table_name, n_rows FROM {{warehouse_build}}
UNION ALL SELECT 'destination', 'indicant', count(*) FROM {{low_oxygen_rows}}
UNION ALL SELECT 'destination', 'alert', count(*) FROM {{bloom_alert_rows}}
UNION ALL SELECT 'destination', 'snapshot', count(*) FROM {{wide_readings}}
