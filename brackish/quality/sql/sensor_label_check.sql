SELECT label, CASE WHEN n IS NULL THEN 'warehouse' WHEN sns_id IS NULL THEN 'source' ELSE 'both' END AS found_in,
    coalesce(n, 0) AS n_rows
FROM (SELECT sensor AS label, count(*) AS n FROM readings WHERE sensor IS NOT NULL GROUP BY sensor) AS used
FULL JOIN (SELECT m_name || '-' || sns_id AS label, sns_id FROM {{sensor_models}}) AS rebuilt USING (label)
