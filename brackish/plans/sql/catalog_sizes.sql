-- The rows of every published table and view that the readings give.
SELECT CASE layer WHEN 'source' THEN 'data_source' WHEN 'transformed' THEN 'data_transf' ELSE 'data_dest' END
    AS schema_name, table_name AS object_name, 'table' AS kind, n_rows
FROM {{layer_sizes}}
UNION ALL SELECT 'data_dest', 'vw_all_data_all_deployments', 'view', count(*) FROM {{wide_readings}}
UNION ALL SELECT 'data_dest', 'vw_all_deployments', 'view', count(*) FROM {{deployments}}
UNION ALL SELECT 'data_dest', 'vw_algae_bloom_locations', 'view', count(*) FROM {{alert_locations}}
