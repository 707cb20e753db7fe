-- One row for each reference from a child row to a parent, with the parent's natural key as a list of texts.
WITH measured AS {{measured_rows}}, flags AS (
    SELECT 'indicant' AS flag, * FROM {{low_oxygen_rows}}
    UNION ALL BY NAME SELECT 'alert' AS flag, * FROM {{bloom_alert_rows}}
), placed AS {{deployments}}
SELECT 'station' AS child_table, 'waterbody' AS parent_table, [wb_name] AS parent FROM {{stations}}
UNION ALL SELECT 'location', 'station', [wb_name, st_name] FROM {{locations}}
UNION ALL SELECT 'lease', 'station', [wb_name, st_name] FROM {{lease_register}}
UNION ALL SELECT 'deployment', 'location', [wb_name, st_name, lc_latitude::TEXT, lc_longitude::TEXT] FROM placed
UNION ALL SELECT 'deployment', 'mooring', [mo_type] FROM placed
UNION ALL SELECT 'sensor', 'model', [m_name] FROM {{sensor_models}}
UNION ALL SELECT 'measurement', 'deployment',
    [wb_name, st_name, lc_latitude::TEXT, lc_longitude::TEXT, mo_type, dpl_start_date::TEXT, dpl_end_date::TEXT]
    FROM measured
UNION ALL SELECT 'measurement', 'sensor', [sns_id::TEXT] FROM measured WHERE sns_id IS NOT NULL
UNION ALL SELECT 'measurement', 'variable', [var_name] FROM measured
UNION ALL SELECT 'measurement', 'unit', [u_name] FROM measured
UNION ALL SELECT 'measurement', 'depth', [dpt_value_mt::TEXT] FROM measured
UNION ALL SELECT flag, 'location', [wb_name, st_name, lc_latitude::TEXT, lc_longitude::TEXT] FROM flags
UNION ALL SELECT flag, 'unit', [u_name] FROM flags
