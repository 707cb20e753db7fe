SELECT *, (SELECT count(*) FROM {{wide_readings}}) AS snapshot_rows FROM {{bay_temperature_by_depth}}
