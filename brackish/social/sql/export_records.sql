-- All records of the exports, numbered from the header on.
SELECT export_id AS file_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
FROM (
    SELECT export_id, list_filter(
        list_transform(
            regexp_extract_all(content, '(?:"(?:[^"]|"")*(?:"|$))?[^,\n]*(?:,(?:"(?:[^"]|"")*(?:"|$))?[^,\n]*)*\n?'),
            lambda record: regexp_replace(record, '\r?\n$', '')
        ),
        lambda record: record <> ''
    ) AS records
    FROM comment_exports
)
