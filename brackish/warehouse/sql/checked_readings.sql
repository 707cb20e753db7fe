-- Source rows with the list of their faults.
SELECT *, list_filter([
    CASE WHEN length(waterbody) > 250 THEN ['waterbody', 'too_long', waterbody] END,
    CASE WHEN length(station) > 250 THEN ['station', 'too_long', station] END,
    CASE WHEN length(units) > 250 THEN ['units', 'too_long', units] END,
    CASE WHEN length(split_part(sensor, '-', 1)) > 250 THEN ['sensor', 'too_long', sensor] END,
    CASE WHEN length(variable) > 150 THEN ['variable', 'too_long', variable] END,
    CASE WHEN length(mooring) > 50 THEN ['mooring', 'too_long', mooring] END,
    CASE WHEN abs(latitude) >= 1000 THEN ['latitude', 'out_of_range', latitude::VARCHAR] END,
    CASE WHEN abs(longitude) >= 1000 THEN ['longitude', 'out_of_range', longitude::VARCHAR] END,
    CASE WHEN abs(round(depth, 2)) >= 1000000 THEN ['depth', 'out_of_range', depth::VARCHAR] END,
    CASE WHEN NOT regexp_full_match(lease, 'NA|[0-9]{1,18}') THEN ['lease', 'malformed', lease] END,
    CASE WHEN deployment_period IS NOT NULL AND NOT (
        regexp_full_match(deployment_period, '\d{4}-\d\d-\d\d to \d{4}-\d\d-\d\d')
        AND try_cast(split_part(deployment_period, ' to ', 1) AS DATE) IS NOT NULL
        AND try_cast(split_part(deployment_period, ' to ', 2) AS DATE) IS NOT NULL
    ) THEN ['deployment_period', 'malformed', deployment_period] END,
    CASE WHEN sensor IS NOT NULL AND NOT regexp_full_match(split_part(sensor, '-', 2), '[0-9]{1,18}')
        THEN ['sensor', 'malformed', sensor] END
], lambda fault: fault IS NOT NULL) AS faults
FROM readings
