SELECT 'first' AS phase, * FROM {{catalog_sizes}}
UNION ALL
SELECT 'reloaded', * FROM (WITH readings AS MATERIALIZED {{stored_and_delivered_readings}} FROM {{catalog_sizes}})
