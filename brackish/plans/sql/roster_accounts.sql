SELECT list_id, line_no, first_stem || last_stem || sha256(first_stem || last_stem || email)[:2] AS account_name, email,
    'username: ' || account_name || ' email: ' || email AS manifest_line
FROM {{parse_roster}}
WHERE well_formed AND list_id NOT IN (SELECT list_id FROM {{roster_duplicates}})
