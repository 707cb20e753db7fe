WITH corpus AS MATERIALIZED {{clean_forum_text}} FROM {{corpus_collocations}}
