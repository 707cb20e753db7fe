"""Operators on ordered series that stay parallel when the data is heavily skewed towards one series.

A plain window would process a whole series in one task. Here each series is split into contiguous blocks that are
processed independently. Only the rows at block boundaries are then combined across blocks. The result never depends
on where the boundaries fall.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from brackish.functions.nulls import all_of
from brackish.functions.times import day_bucket

# Takes an accessor for the previous segment's columns and returns whether the current segment continues its run.
RunPredicate = Callable[[Callable[[str], Column]], Column]

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def merge_runs(
    segments: DataFrame,
    series: Sequence[str],
    start: str,
    blocks: Sequence[Column],
    merged: Mapping[str, Callable[[str], Column]],
    alike: Sequence[str] = (),
    continues: RunPredicate = lambda previous: F.lit(True),
    keep: Column | None = None,
) -> DataFrame:
    """Merge adjacent segments of each series into maximal runs (gaps and islands).

    A segment is a single row or a previously merged run, and `start` must be unique within its series. It extends the
    previous run if their `alike` columns match and `continues` is true. A run has the minimum `start` of its segments.
    `merged` maps columns to aggregate functions, which must support partial aggregation, like sum or max.

    `blocks` are increasingly coarse bucket expressions, each non-decreasing in `start`; a final pass merges two runs
    per coarsest block. Only runs that satisfy `keep` are returned; the rest are dropped as soon as they are complete.
    """
    keep = F.lit(True) if keep is None else keep
    runs = segments.withColumns({"_first": F.lit(True), "_last": F.lit(True)})
    aggregates = {start: F.min, **merged, "_first": F.max, "_last": F.max}
    for block in [*blocks, F.lit(0)]:
        # A run that touches neither block boundary is complete, and passes through in its own window partition.
        at_boundary = F.col("_first") | F.col("_last")
        runs = runs.filter(at_boundary | keep).withColumns(
            {"_block": block, "_complete": F.when(~at_boundary, F.col(start))}
        )
        partition_cols = [*series, "_block", "_complete"]
        window = Window.partitionBy(*partition_cols).orderBy(start)
        # Filter complete single-segment runs early to reduce the input to the aggregation.
        is_singleton = (
            F.col("_opens")
            & F.lead("_opens", default=False).over(window)
            & ~at_boundary
        )
        runs = (
            _mark_run_starts(runs, window, start, alike, continues)
            .withColumns(
                {
                    "_run": F.count_if("_opens").over(
                        window.rowsBetween(*_CUMULATIVE_FRAME)
                    ),
                    "_alone": is_singleton,
                }
            )
            .filter(~F.col("_alone") | keep)
            .groupBy(*partition_cols, "_run", *alike)
            .agg(*(agg_func(name).alias(name) for name, agg_func in aggregates.items()))
        )
    return runs.filter(keep).select(*series, start, *alike, *merged)


def _mark_run_starts(
    segments: DataFrame,
    window: WindowSpec,
    start: str,
    alike: Sequence[str],
    continues: RunPredicate,
) -> DataFrame:
    """Flag segments that start a run in `_opens`, and update `_first` and `_last` to the current block's boundaries."""

    def previous(name: str) -> Column:
        return F.lag(name).over(window)

    matches_previous = all_of(previous(name).eqNullSafe(F.col(name)) for name in alike)
    extends_run = (
        previous("_last") & F.col("_first") & matches_previous & continues(previous)
    )
    return segments.withColumns(
        {
            "_opens": ~extends_run.eqNullSafe(True),
            "_first": F.col("_first") & previous(start).isNull(),
            "_last": F.col("_last") & F.lead(start).over(window).isNull(),
        }
    )


def with_neighbours(
    df: DataFrame,
    series: Sequence[str],
    order: str,
    block: Column,
    value: str,
    reach: int,
    keep: Column | None = None,
) -> DataFrame:
    """Add `neighbourhood`: an array of the values in a centred window of `reach` rows on either side of each row.

    `order` must be unique within a series, `block` non-decreasing in `order`, and `value` non-null. Rows too close to
    either end of their series to have a full window are dropped, as are those that fail `keep`.
    """
    keep = F.lit(True) if keep is None else keep
    offsets = range(-reach, reach + 1)
    neighbours = F.col("neighbourhood")
    is_complete = neighbours[0].isNotNull() & neighbours[2 * reach].isNotNull()

    block_window = Window.partitionBy(*series, block).orderBy(order)
    partial_df = df.withColumn(
        "neighbourhood",
        F.array(*(F.lead(value, i).over(block_window) for i in offsets)),
    )

    # A missing neighbour is in another block. It and all rows in between are boundary rows too, so the offsets hold.
    boundary_window = Window.partitionBy(*series, F.when(is_complete, block)).orderBy(
        order
    )
    filled = F.array(
        *(
            F.coalesce(neighbours[reach + i], F.lead(value, i).over(boundary_window))
            for i in offsets
        )
    )
    return (
        partial_df.filter(~is_complete | keep)
        .withColumn("neighbourhood", filled)
        .filter(is_complete & keep)
    )


def forward_fill(
    df: DataFrame,
    series: Sequence[str],
    time: str,
    value: str,
    max_age: timedelta,
    n_partitions: int | None = None,
) -> DataFrame:
    """Forward-fill each row with the latest non-null `value` in its series that is at most `max_age` old.

    `time` must be unique within a series. Returns the series, time and value columns, plus the value's timestamp as
    `<value>_at`. Blocks span whole days, and values near the end of a block are replicated into the next one. Blocks
    are distributed over `n_partitions` partitions; by default Spark chooses the number.
    """
    block_days = 4 * (max_age.days + 1)
    own_block = day_bucket(time, block_days)
    expiry_block = day_bucket(F.col(time) + F.lit(max_age), block_days)
    crosses_boundary = F.isnotnull(value) & (expiry_block != own_block)
    target_blocks = F.when(
        crosses_boundary, F.array(own_block, expiry_block)
    ).otherwise(F.array(own_block))
    bucketed = df.withColumn("_block", F.explode(target_blocks))
    if n_partitions:
        bucketed = bucketed.repartition(n_partitions, *series, "_block")

    cumulative_window = (
        Window.partitionBy(*series, "_block")
        .orderBy(time)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    latest = F.last(value, ignorenulls=True).over(cumulative_window)
    latest_at = F.last(F.when(F.isnotnull(value), F.col(time)), ignorenulls=True).over(
        cumulative_window
    )
    is_fresh = F.col(time) - F.col("_latest_at") <= F.lit(max_age)
    return (
        bucketed.withColumns({"_latest": latest, "_latest_at": latest_at})
        .filter(F.col("_block") == own_block)
        .select(
            *series,
            time,
            F.when(is_fresh, F.col("_latest")).alias(value),
            F.when(is_fresh, F.col("_latest_at")).alias(f"{value}_at"),
        )
    )
