-- Each row that a deletion can reach, with the waterbody, station and sensor that it depends on.
WITH dependants AS (
    SELECT DISTINCT 'waterbody' AS table_name, wb_name, NULL::VARCHAR AS st_name, NULL::BIGINT AS sns_id
    FROM {{sound_rows}}
    UNION ALL SELECT 'station', wb_name, st_name, NULL FROM {{stations}}
    UNION ALL SELECT 'lease', wb_name, st_name, NULL FROM {{lease_register}}
    UNION ALL SELECT 'location', wb_name, st_name, NULL FROM {{locations}}
    UNION ALL SELECT 'deployment', wb_name, st_name, NULL FROM {{deployments}}
    UNION ALL SELECT 'indicant', wb_name, st_name, NULL FROM {{low_oxygen_rows}}
    UNION ALL SELECT 'alert', wb_name, st_name, NULL FROM {{bloom_alert_rows}}
    UNION ALL SELECT 'sensor', NULL, NULL, sns_id FROM {{sensor_models}}
    UNION ALL SELECT 'measurement', wb_name, st_name, sns_id FROM {{measured_rows}}
), deleted AS (
    SELECT table_name, count(*) AS n_gone
    FROM dependants
    WHERE EXISTS (
        FROM warehouse_edits
        WHERE request = 'delete_waterbody' AND waterbody = wb_name
            OR request = 'delete_station' AND waterbody = wb_name AND station = st_name
            OR request = 'delete_sensor' AND serial_no = sns_id
    )
    GROUP BY table_name
), sizes AS (
    FROM {{warehouse_build}}
    UNION ALL SELECT 'indicant', count(*) FROM dependants WHERE table_name = 'indicant'
    UNION ALL SELECT 'alert', count(*) FROM dependants WHERE table_name = 'alert'
)
SELECT table_name, n_rows AS n_before, coalesce(n_gone, 0) AS n_deleted, n_before - n_deleted AS n_after
FROM sizes LEFT JOIN deleted USING (table_name)
