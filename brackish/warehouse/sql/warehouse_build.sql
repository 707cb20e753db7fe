SELECT table_name, count(dimension) AS n_rows
FROM (SELECT unnest(['waterbody', 'mooring', 'model', 'variable', 'unit', 'depth']) AS table_name)
LEFT JOIN {{dimension_labels}} ON dimension = table_name
GROUP BY table_name
UNION ALL SELECT 'station', count(*) FROM {{stations}}
UNION ALL SELECT 'location', count(*) FROM {{locations}}
UNION ALL SELECT 'deployment', count(*) FROM {{deployments}}
UNION ALL SELECT 'lease', count(*) FROM {{lease_register}}
UNION ALL SELECT 'sensor', count(*) FROM {{sensor_models}}
UNION ALL SELECT 'measurement', count(*) FROM {{measured_rows}}
