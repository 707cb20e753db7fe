WITH sensors AS {{sensor_models}}, requests AS (
    SELECT *,
        new_serial_no IN (SELECT sns_id FROM sensors) OR count(*) OVER (PARTITION BY new_serial_no) > 1 AS refused
    FROM {{latest_rekeys}}
    WHERE serial_no IN (SELECT sns_id FROM sensors)
)
SELECT sensors.sns_id AS old_sns_id,
    CASE WHEN NOT refused THEN new_serial_no ELSE sensors.sns_id END AS sns_id,
    CASE WHEN refused THEN 'refused' WHEN NOT refused THEN 'rekeyed' ELSE 'untouched' END AS outcome,
    coalesce(n, 0) AS n_measurements
FROM sensors
LEFT JOIN requests ON serial_no = sensors.sns_id
LEFT JOIN (SELECT sns_id, count(*) AS n FROM {{measured_rows}} GROUP BY sns_id) AS counts USING (sns_id)
