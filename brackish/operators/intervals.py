"""Date interval overlap detection, using a sweep-line algorithm instead of pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.scratch import materialize


def find_overlapping_intervals(
    intervals: DataFrame,
    owner: str,
    place_cols: Sequence[str],
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return the intervals that overlap an interval with the same owner at a different place.

    `intervals` must be distinct, inclusive at both ends, and have start <= end. `n_clashes` is the number of such
    overlapping intervals, and `days_in_doubt` is the number of the interval's days covered by at least one of them.

    Both are differences of running totals between the interval's start date and the day after its end. The windows run
    over dates rather than intervals, so their size is bounded by the date range however many intervals an owner has.
    """
    events = intervals.select(
        "*",
        F.expr(
            f"stack(2, `{start_col}`, true, date_add(`{end_col}`, 1), false) AS (_day, _arrival)"
        ),
    )
    place_totals = _running_totals_by_place(events, [owner, *place_cols])
    owner_totals = materialize(
        _running_totals_by_owner(place_totals, owner), "stay-totals"
    )
    other_place_totals = place_totals.join(owner_totals, [owner, "_day"]).select(
        owner,
        *place_cols,
        "_day",
        (F.col("_all_begun") - F.col("_begun")).alias("_begun"),
        (F.col("_all_over") - F.col("_over")).alias("_over"),
        "_doubtful",
    )
    # An interval overlaps those that start on or before its end date, minus those that end before its start date.
    overlap_count_delta = F.when(F.col("_arrival"), -F.col("_over")).otherwise(
        F.col("_begun")
    )
    overlap_days_delta = F.when(F.col("_arrival"), -F.col("_doubtful")).otherwise(
        F.col("_doubtful")
    )
    return (
        events.join(other_place_totals, [owner, *place_cols, "_day"])
        .groupBy(intervals.columns)
        .agg(
            F.sum(overlap_count_delta).alias("n_clashes"),
            F.sum(overlap_days_delta).alias("days_in_doubt"),
        )
        .filter(F.col("n_clashes") > 0)
    )


def _running_sum(column: Column | str, partition_cols: Sequence[str]) -> Column:
    return F.sum(column).over(
        Window.partitionBy(*partition_cols)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _running_totals_by_place(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count intervals started and ended before each event day per place, and flag when it turns active or inactive."""
    daily_df = events.groupBy(*keys, "_day").agg(
        F.count_if("_arrival").alias("_arrivals"),
        F.count_if(~F.col("_arrival")).alias("_departures"),
    )
    n_active = F.col("_begun") + F.col("_arrivals") - F.col("_over")
    n_active_before = n_active - F.col("_arrivals") + F.col("_departures")
    return daily_df.withColumns(
        {
            "_begun": _running_sum("_arrivals", keys) - F.col("_arrivals"),
            "_over": _running_sum("_departures", keys),
        }
    ).withColumn(
        "_places_gained", (n_active > 0).cast("int") - (n_active_before > 0).cast("int")
    )


def _running_totals_by_owner(place_totals: DataFrame, owner: str) -> DataFrame:
    """Roll up the place totals per owner and event day, and count the preceding days with multiple active places."""
    daily_df = place_totals.groupBy(owner, "_day").agg(
        *(
            F.sum(name).alias(name)
            for name in ("_arrivals", "_departures", "_places_gained")
        )
    )
    days_since_prev = F.datediff(
        "_day", F.lag("_day").over(Window.partitionBy(owner).orderBy("_day"))
    )
    n_places_before = _running_sum("_places_gained", [owner]) - F.col("_places_gained")
    return daily_df.withColumn(
        "_doubtful", F.when(n_places_before > 1, days_since_prev).otherwise(0)
    ).select(
        owner,
        "_day",
        (_running_sum("_arrivals", [owner]) - F.col("_arrivals")).alias("_all_begun"),
        _running_sum("_departures", [owner]).alias("_all_over"),
        _running_sum("_doubtful", [owner]).alias("_doubtful"),
    )
