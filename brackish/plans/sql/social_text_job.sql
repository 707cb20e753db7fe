WITH forum_comments AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY export_id, record_no) AS row_no, id, community, body FROM {{exported_comments}}
)
SELECT 'sentiment' AS section, type AS item, n FROM {{forum_sentiment_summary}}
UNION ALL SELECT 'forum_terms', term, n FROM {{forum_word_cloud}}
UNION ALL SELECT 'microblog_terms', term, n FROM {{microblog_word_cloud}}
