"""Gap-free surrogate key generation without a global sort, and deduplication by key.

Both key assignment strategies partition the rows, count each partition, and add its offset to the row positions
within it. Both are deterministic across task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.operators.sizes import coalesce_if_tiny
from brackish.scratch import new_scratch_path, materialize_to_parquet
from brackish.sources.filesystem import SharedPath

# Fixed, so that keys don't depend on the size of the cluster.
KEY_BUCKETS = 4096
MAX_BROADCAST_FILES = 1_000_000


def assign_keys_by_group(
    df: DataFrame, name: str, within: str, last_used: Mapping[str, int]
) -> DataFrame:
    """Assign sequential keys to distinct rows within each group, continuing from the group's entry in `last_used`.

    `within` is the grouping column; rows of unlisted groups are dropped. A row's key depends only on the set of rows,
    not on their order or partitioning. Rows are split into hash buckets, so a large group is distributed evenly, and
    the broadcast offsets have at most `KEY_BUCKETS` rows for each listed group.
    """
    bucketed_df = df.filter(F.col(within).isin(*last_used)).withColumn(
        "_bucket", F.pmod(F.xxhash64(*df.columns), F.lit(KEY_BUCKETS))
    )
    base_key = F.create_map(
        *(F.lit(item) for entry in last_used.items() for item in entry)
    )[F.col(within)]
    running_count = F.sum("_rows").over(Window.partitionBy(within).orderBy("_bucket"))
    offsets = (
        bucketed_df.groupBy(within, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .select(
            within,
            "_bucket",
            (base_key + running_count - F.col("_rows")).alias("_offset"),
        )
    )
    position = F.row_number().over(
        Window.partitionBy(within, "_bucket").orderBy(*df.columns)
    )
    return (
        bucketed_df.withColumn("_position", position)
        .join(F.broadcast(offsets), [within, "_bucket"])
        .select((F.col("_offset") + F.col("_position")).alias(name), *df.columns)
    )


def assign_keys(df: DataFrame, name: str, last_used: int = 0) -> DataFrame:
    """Assign sequential keys from `last_used` + 1 to all rows, including duplicates, without shuffling them.

    The rows are materialized to scratch space once to make their order stable. Offsets are computed per file, and
    Parquet's row index gives each row's position within its file.
    """
    path = new_scratch_path(df.sparkSession, f"before-{name}")
    indexed_df = materialize_to_parquet(df, path).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_position"),
    )
    running_count = F.sum("_rows").over(Window.orderBy("_file"))
    file_offsets = (
        coalesce_if_tiny(indexed_df)
        .groupBy("_file")
        .agg(F.count("*").alias("_rows"))
        .select(
            "_file",
            (running_count - F.col("_rows") + last_used + 1).alias("_first_key"),
        )
    )
    if SharedPath(df.sparkSession, path).data_file_count() <= MAX_BROADCAST_FILES:
        file_offsets = F.broadcast(file_offsets)
    return indexed_df.join(file_offsets, "_file").select(
        (F.col("_first_key") + F.col("_position")).alias(name), *df.columns
    )


def get_max_key(df: DataFrame, name: str) -> int:
    """Return the table's maximum key, or 0 if it is empty."""
    return df.agg(F.max(name)).first()[0] or 0


def assign_keys_after(
    new_df: DataFrame, existing_df: DataFrame, name: str
) -> DataFrame:
    """Assign keys to new rows, continuing the sequence from the maximum key in `existing_df`."""
    return assign_keys(new_df, name, get_max_key(existing_df, name))


def keep_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by `order`.

    Spark also applies the window limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    window = Window.partitionBy(*key).orderBy(*map(F.desc, order))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )
