SELECT unnest(['body', 'community']) AS column_name, unnest([count(body), count(community)]) AS non_null
FROM {{keyword_comments}}
