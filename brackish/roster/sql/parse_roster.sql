WITH cleaned AS (
    SELECT list_id, line_no, regexp_replace({{lower_text}}, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS clean_line
    FROM (SELECT *, line AS text FROM roster_lines)
), cut AS (
    SELECT *, regexp_extract(clean_line, '^[^;]*') AS name, if(name LIKE '% - %', ' - ', '-') AS dash,
        strpos(name, dash) AS dash_at,
        regexp_replace(name[:dash_at], '\P{L}', '', 'g')[:2] AS given,
        regexp_replace(name[dash_at:], '\P{L}', '', 'g')[:5] AS family,
        regexp_replace(clean_line[length(name) + 1:], '[;\t-\r\x85\p{Z}]', '', 'g') AS address,
        dash_at > 0 AND given <> '' AND family <> '' AND address <> '' AS well_formed
    FROM cleaned
    WHERE clean_line <> ''
)
SELECT list_id, line_no, clean_line, if(well_formed, given, NULL) AS first_stem,
    if(well_formed, family, NULL) AS last_stem, if(well_formed, address, NULL) AS email, well_formed
FROM cut
