SELECT id, row_no, community, compound, type FROM {{scored_matches}}
