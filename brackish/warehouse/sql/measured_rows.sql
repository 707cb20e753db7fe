-- The rows that become measurements.
SELECT * FROM {{sound_rows}}
WHERE COLUMNS(* EXCLUDE (ls_id, sns_id, m_name, mes_value, mes_timestamp)) IS NOT NULL
