WITH cut AS MATERIALIZED (
    SELECT source, file_id, record_no = first_no AS is_header, list_transform(
        regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM (
        SELECT *, min(record_no) OVER (PARTITION BY source, file_id) AS first_no
        FROM (SELECT 'forum' AS source, * FROM {{export_records}} UNION ALL SELECT 'readings', * FROM reading_lines)
    )
    WHERE regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",]*))+')
), fields AS (
    SELECT source, file_id, is_header, len(fields) AS n_fields, generate_subscripts(fields, 1)::INTEGER AS column_no,
        unnest(fields) AS field
    FROM cut
)
SELECT source, file_id, column_no, header.field AS column_name,
    CASE
        WHEN count(value) = 0 THEN NULL
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) AND count(try_cast(value AS BIGINT)) = count(value)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS data_type,
    count(data.field) AS n_rows, count(value) AS non_null
FROM (FROM fields WHERE is_header) AS header
LEFT JOIN (SELECT *, nullif(nullif(field, ''), 'NA') AS value FROM fields WHERE NOT is_header) AS data
    USING (source, file_id, n_fields, column_no)
GROUP BY source, file_id, column_no, header.field
