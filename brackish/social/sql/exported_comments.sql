-- The good records of the exports, with their position in the file.
WITH cut AS (
    SELECT file_id AS export_id, record_no, list_transform(
        regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda field: nullif(nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''), 'NA')
    ) AS fields
    FROM {{export_records}}
    WHERE record_no > 1 AND regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",]*)){5}')
)
SELECT export_id, record_no, fields[1] AS id, fields[2] AS community,
    try_cast(regexp_extract(fields[3], '^-?[0-9]+$') AS BIGINT) AS created_utc, fields[4] AS body,
    try_cast(regexp_extract(fields[5], '^-?[0-9]+$') AS BIGINT) AS votes
FROM cut
WHERE (fields[3] IS NULL) = (created_utc IS NULL) AND (fields[5] IS NULL) = (votes IS NULL)
