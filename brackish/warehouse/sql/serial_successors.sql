-- Walks backwards from the ends of the chains, so it never enters a loop.
WITH RECURSIVE links AS {{latest_rekeys}}, ended AS (
    SELECT serial_no, new_serial_no AS final_serial_no, 1::BIGINT AS n_changes
    FROM links
    WHERE new_serial_no NOT IN (SELECT serial_no FROM links)
    UNION ALL
    SELECT links.serial_no, final_serial_no, n_changes + 1 FROM links JOIN ended ON new_serial_no = ended.serial_no
)
SELECT serial_no, final_serial_no, n_changes, n_changes IS NULL AS endless
FROM links LEFT JOIN ended USING (serial_no)
