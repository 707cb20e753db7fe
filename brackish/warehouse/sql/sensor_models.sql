SELECT sns_id, min(m_name) AS m_name, count(DISTINCT m_name) AS n_models
FROM {{sound_rows}}
WHERE sns_id IS NOT NULL
GROUP BY sns_id
