WITH readings AS MATERIALIZED {{load_reading_files}}
FROM {{layer_sizes}}
