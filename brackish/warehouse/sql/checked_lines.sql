-- Delivered data lines with the texts of their fields and their fault, if any.
WITH cut AS (
    SELECT *,
        regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') AS well_quoted,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
            lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
        ) AS texts
    FROM reading_lines
    WHERE line_no <> 1
), converted AS (
    SELECT *,
        list_transform(texts, lambda t: CASE WHEN regexp_full_match(t, '[+-]?\d+(\.\d+)?') THEN t END) AS numbers,
        try_cast(numbers[4] AS DECIMAL(10, 5)) AS latitude,
        try_cast(numbers[5] AS DECIMAL(10, 5)) AS longitude,
        CASE WHEN regexp_full_match(texts[7], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(texts[7] AS TIMESTAMP) END AS "timestamp",
        try_cast(numbers[9] AS DECIMAL(18, 6)) AS depth,
        try_cast(numbers[11] AS DECIMAL(8, 3)) AS value
    FROM cut
)
SELECT *,
    CASE
        WHEN NOT well_quoted OR len(texts) <> 13 THEN NULL
        WHEN texts[4] IS NOT NULL AND latitude IS NULL THEN 'latitude'
        WHEN texts[5] IS NOT NULL AND longitude IS NULL THEN 'longitude'
        WHEN texts[7] IS NOT NULL AND "timestamp" IS NULL THEN 'timestamp'
        WHEN texts[9] IS NOT NULL AND depth IS NULL THEN 'depth'
        WHEN texts[11] IS NOT NULL AND value IS NULL THEN 'value'
    END AS column_name,
    CASE
        WHEN NOT well_quoted THEN 'quoting'
        WHEN len(texts) <> 13 THEN 'field_count'
        WHEN column_name IS NOT NULL THEN 'value'
    END AS fault
FROM converted
