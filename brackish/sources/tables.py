"""Input tables and their declared schemas. Each is a file or folder named `NAME.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

READING_COLUMNS = {
    "waterbody": "string",
    "station": "string",
    "lease": "string",
    "latitude": "decimal(10,5)",
    "longitude": "decimal(10,5)",
    "deployment_period": "string",
    "timestamp": "timestamp_ntz",
    "sensor": "string",
    "depth": "decimal(18,6)",
    "variable": "string",
    "value": "decimal(8,3)",
    "units": "string",
    "mooring": "string",
}

SCHEMAS = {
    "readings": ", ".join(
        f"{name} {data_type}" for name, data_type in READING_COLUMNS.items()
    ),
    "reading_lines": "file_id bigint, line_no bigint, line string",
    "warehouse_edits": (
        "edit_id bigint, request string, waterbody string, station string, serial_no bigint, new_serial_no bigint"
    ),
    "forum_comments": (
        "row_no bigint, id string, community string, created_at timestamp_ntz, body string, hand_label string"
    ),
    "comment_exports": "export_id bigint, content string",
    "microblog_posts": "row_no bigint, posted_at timestamp_ntz, description string",
    "tagged_sentences": "sentence_id bigint, fold string, words array<string>, tags array<string>",
    "roster_lines": "list_id bigint, line_no bigint, line string",
    "sentiment_lexicon": "token string, kind string, valence decimal(4,2)",
    "word_tags": "token string, tag string",
    "stop_words": "token string",
    "emoji_names": "emoji string, name string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
