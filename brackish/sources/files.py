"""Read directories of text and CSV files. Files are identified by path; a later-sorting path is a newer delivery."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brackish.scratch import materialize


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    keep_returns: bool = False,
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Read all files under `path` as `(file_id, line_no, line)`, numbering lines from 1 and stripping LF or CRLF.

    With `keep_returns`, only the LF is stripped. Files whose `file_id` is in `skipped` are not opened. Large files are
    read in parallel splits: each task numbers its lines locally, and cumulative line counts give each split's offset.
    """
    text = F.col("value")
    uri = F.col("_metadata.file_path")
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    if skipped is not None:
        files_to_read = (
            _list_files(spark, path)
            .select(uri, _file_id(uri))
            .join(skipped, "file_id", "left_anti")
        )
        raw_lines = raw_lines.filter(
            uri.isin([row.file_path for row in files_to_read.collect()])
        )
    lines = materialize(
        raw_lines.select(
            uri.alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            (text if keep_returns else strip_carriage_return(text)).alias("line"),
        ),
        "lines",
    )
    cumulative_lines = F.sum("n_lines").over(Window.partitionBy("uri").orderBy("split"))
    split_offsets = (
        lines.groupBy("uri", "split")
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .select(
            "uri",
            "split",
            _file_id(F.col("uri")),
            (cumulative_lines - F.col("last_position")).alias("shift"),
        )
    )
    return lines.join(materialize(split_offsets, "splits"), ["uri", "split"]).select(
        "file_id", (F.col("position") + F.col("shift")).alias("line_no"), "line"
    )


def _list_files(spark: SparkSession, *paths: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )


def contains_csv(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a '.csv' file or a directory containing one."""
    return not _list_files(spark, path).filter(F.col("path").ilike("%.csv")).isEmpty()


def _file_id(uri: Column) -> Column:
    """Derive `file_id` by percent-decoding the file URI."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))).alias("file_id")


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing CR left over from a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def read_typed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read trusted CSV files with a header and one record per line, failing on a malformed value or header mismatch.

    Unquoted empty fields are read as null, and quoted ones as empty strings.
    """
    # Use a null marker that never occurs in the data, so Spark doesn't read quoted empty fields as null.
    return spark.read.csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        escape='"',
        nullValue="\0",
        mode="FAILFAST",
    )


def folder_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a metadata-only fingerprint that changes when a file under `paths` is added, removed or rewritten."""
    files = _list_files(spark, *paths)
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"
