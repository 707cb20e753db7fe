SELECT * FROM readings
WHERE variable = 'Dissolved Oxygen'
    AND round(value, 2) <= CASE units WHEN 'percent saturation' THEN 27 WHEN 'mg/L' THEN 3 END
