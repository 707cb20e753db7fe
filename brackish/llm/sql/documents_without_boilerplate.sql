WITH lines AS (
    SELECT doc_id, source, generate_subscripts(pieces, 1) AS position, unnest(pieces) AS line
    FROM (SELECT *, string_split(text, chr(10)) AS pieces FROM documents)
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT [source]) OVER (PARTITION BY bare) >= 5 AS boilerplate
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines)
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT boilerplate), '') AS text,
        count(*) FILTER (boilerplate) AS lines_removed
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(lines_removed, 0) AS lines_removed FROM documents LEFT JOIN cleaned USING (doc_id)
