"""Streaming sources for incoming Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession

from brackish.scratch import new_scratch_path
from brackish.sources.filesystem import SharedPath
from brackish.sources.tables import SCHEMAS, read_table, table_path


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using the declared schema of an input table."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)


def backfill(
    spark: SparkSession, data_dir: str, table: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of roughly `batches` micro-batches to backfill a new streaming job.

    A table with enough files is streamed in place. Otherwise it is first copied, unchanged and in order, into more files.
    """
    df = read_table(spark, data_dir, table)
    source_dir = table_path(data_dir, table)
    if SharedPath(spark, source_dir).data_file_count() < batches:
        source_dir = new_scratch_path(spark, f"backfill-{table}")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            source_dir
        )
    return read_file_stream(
        spark,
        source_dir,
        table,
        math.ceil(SharedPath(spark, source_dir).data_file_count() / batches),
    )
