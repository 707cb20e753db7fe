SELECT waterbody, year("timestamp")::INTEGER AS reading_year, count(*) FILTER (len(faults) = 0) AS n_staged,
    count(*) FILTER (len(faults) > 0) AS n_quarantined,
    (sum(value) FILTER (len(faults) = 0))::DECIMAL(28, 3) AS value_sum
FROM {{checked_readings}}
GROUP BY ALL
