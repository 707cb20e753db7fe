SELECT fault[1] AS column_name, fault[2] AS reason, count(*) AS n_rows, count(DISTINCT fault[3]) AS n_values
FROM (SELECT unnest(faults) AS fault FROM {{checked_readings}})
GROUP BY ALL
