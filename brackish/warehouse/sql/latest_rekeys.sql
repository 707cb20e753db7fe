SELECT serial_no, arg_max(new_serial_no, edit_id) AS new_serial_no
FROM warehouse_edits
WHERE request = 'rekey_sensor' AND serial_no IS NOT NULL AND new_serial_no IS NOT NULL
GROUP BY serial_no
