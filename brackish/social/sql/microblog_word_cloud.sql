WITH corpus AS MATERIALIZED {{clean_microblog_text}} FROM {{corpus_word_cloud}}
