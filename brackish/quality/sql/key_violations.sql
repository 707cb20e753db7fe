WITH sound AS {{sound_rows}}, meanings AS (
    SELECT 'lease' AS key_name, ls_id::VARCHAR AS key_value, wb_name AS part_1, st_name AS part_2 FROM sound
    UNION SELECT 'serial', sns_id::VARCHAR, m_name, '' FROM sound
    UNION SELECT 'station_name', st_name, wb_name, '' FROM sound
    UNION SELECT 'position', lc_latitude::VARCHAR || ',' || lc_longitude::VARCHAR, wb_name, st_name FROM sound
)
SELECT key_name, key_value, count(*) AS n FROM meanings WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING n > 1
UNION ALL
SELECT 'comment_id', id, count(*) AS n FROM forum_comments GROUP BY id HAVING n > 1 OR id IS NULL
