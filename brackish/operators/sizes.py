"""Size-based broadcast and partitioning heuristics. Sizes come from file listings, so no Spark job is triggered."""

import math

from pyspark.sql import DataFrame

# A single task processes a table of up to this size faster than Spark can schedule a shuffle.
TINY_TABLE_BYTES = 2**19
# A single task can sort or group this many readings in a few hundred megabytes of memory.
ROWS_PER_TASK = 2**20


def fits_broadcast(df: DataFrame, widened: DataFrame | None = None) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold.

    If `widened` is given, the estimate is scaled to the row width of that DataFrame's schema.
    """
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    width_ratio = (
        1
        if widened is None
        else widened._jdf.schema().defaultSize() / df._jdf.schema().defaultSize()
    )
    return (
        estimated_bytes * width_ratio
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of all sources that `df` scans."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(scans.apply(index).computeStats().sizeInBytes())
        for index in range(scans.size())
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _has_low_parallelism(df: DataFrame) -> bool:
    """Return whether the scan may use no more than a quarter of the cores, as a row group is read by a single task."""
    return (
        input_bytes(df)
        < _default_parallelism(df)
        * df.sparkSession._jconf.filesMaxPartitionBytes()
        // 4
    )


def repartition_if_small(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input across all cores by a unique key before costly per-row work. No-op for large inputs."""
    return (
        df.repartition(_default_parallelism(df), *key)
        if _has_low_parallelism(df)
        else df
    )


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by a unique key, preventing AQE from coalescing a small input into too few partitions."""
    return (
        df.repartition(_default_parallelism(df), *key)
        if _has_low_parallelism(df)
        else df.repartition(*key)
    )


def estimate_partition_count(df: DataFrame, n_rows: int) -> int:
    """Return a partition count for `n_rows`: at least one per core, with at most about `ROWS_PER_TASK` rows each.

    By default, Spark sizes a shuffle by its compressed bytes and never exceeds the session's shuffle partition count.
    """
    return max(_default_parallelism(df), math.ceil(n_rows / ROWS_PER_TASK))


def coalesce_if_tiny(table: DataFrame) -> DataFrame:
    """Coalesce a tiny table to one partition, so that Spark plans aggregations and windows without a shuffle."""
    is_tiny = (
        input_bytes(table)
        <= TINY_TABLE_BYTES
        <= table.sparkSession._jconf.filesMaxPartitionBytes()
    )
    return table.coalesce(1) if is_tiny else table


def rebalance_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance partitions by `column`, splitting skewed values across tasks.

    An input smaller than one split is returned unchanged: so few tasks read it that each can write a file per value.
    """
    is_small = input_bytes(df) < df.sparkSession._jconf.filesMaxPartitionBytes()
    return df if is_small else df.hint("rebalance", column)
