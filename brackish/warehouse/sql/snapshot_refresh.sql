SELECT unnest(['filled', 'stale']) AS phase, * FROM {{snapshot_report}}
UNION ALL
SELECT 'refreshed', * FROM (WITH readings AS MATERIALIZED {{stored_and_delivered_readings}} FROM {{snapshot_report}})
