"""Corpus tables and their declared schemas. Each is a `NAME.parquet` file or directory in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. It may have extra columns, or wider or narrower numeric types than its declared schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC-32 of `doc_id` as a string. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
