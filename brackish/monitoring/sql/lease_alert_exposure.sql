SELECT ls_id, wb_name, st_name, count(al_type) AS n_alerts, count(DISTINCT ind_timestamp::DATE) AS alert_days,
    min(ind_timestamp) AS first_alert, max(ind_timestamp) AS last_alert
FROM {{lease_register}} AS leases
LEFT JOIN {{bloom_alert_rows}} AS alerts USING (wb_name, st_name)
GROUP BY ALL
