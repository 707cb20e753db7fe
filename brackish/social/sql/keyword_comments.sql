SELECT row_no, id, community, body
FROM forum_comments
WHERE regexp_matches(body, '[Mm]icro-?plastic') AND regexp_matches(body, '[Oo]cean|[Ll]ake|[Ww]ater')
