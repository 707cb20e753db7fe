SELECT 'station_lease' AS listing, station AS value_1, lease AS value_2 FROM readings
UNION SELECT 'position', latitude::VARCHAR, longitude::VARCHAR FROM readings
UNION SELECT 'sensor', sensor, NULL FROM readings
UNION SELECT 'year', year("timestamp")::VARCHAR, NULL FROM readings
