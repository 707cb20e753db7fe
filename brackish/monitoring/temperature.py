"""Depth profiles computed from the wide view or its snapshot."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.numbers import exact_mean, label_by_sign, rounded_abs_diff
from brackish.functions.oxygen import TEMPERATURE
from brackish.functions.times import date_of, in_year, reading_year
from brackish.warehouse.model import STATION_KEY

# The two bays and the year used in the standard comparison report.
FIRST_BAY = "St. Margarets Bay"
FIRST_BAY_LABEL = "St Margaret Bay"
SECOND_BAY = "Shad Bay"
REPORT_YEAR = 2018


class ComparisonGroup(NamedTuple):
    """A group of readings to compare: its row filter, the label used when it is warmer, and its mean column name."""

    rows: Column
    label: str
    mean_column: str


def filter_readings(
    wide_df: DataFrame, year: int, variable: str, *waterbodies: str
) -> DataFrame:
    """Filter readings to one variable, one calendar year and the given waterbodies."""
    in_waterbodies = F.col("wb_name").isin(*waterbodies)
    return wide_df.filter(
        in_waterbodies
        & (F.col("var_name") == variable)
        & in_year(F.col("mes_timestamp"), year)
    )


def compute_depth_profiles(wide_df: DataFrame) -> DataFrame:
    """Compute the count and mean of values per waterbody, year, variable, unit and depth."""
    return (
        wide_df.filter(filled("mes_timestamp"))
        .groupBy(
            "wb_name",
            reading_year("mes_timestamp").alias("reading_year"),
            "var_name",
            "u_name",
            "dpt_value_mt",
        )
        .agg(
            F.count("mes_value").alias("n_values"),
            exact_mean(F.col("mes_value")).alias("mean_value"),
        )
    )


def compare_by_depth(
    temperatures: DataFrame,
    first: ComparisonGroup,
    second: ComparisonGroup,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return both groups' rounded means, their difference and the warmer group's label at each shared depth.

    Conditional aggregation computes both means in a single scan, without a join.
    """
    means = (
        exact_mean(F.when(group.rows, F.col("mes_value"))).alias(group.mean_column)
        for group in (first, second)
    )
    first_mean = F.col(first.mean_column)
    second_mean = F.col(second.mean_column)
    warmer_label = label_by_sign(
        first_mean - second_mean, second.label, "same temperature", first.label
    )
    return (
        temperatures.filter(first.rows | second.rows)
        .groupBy(*within, "dpt_value_mt")
        .agg(
            *means,
            (F.bool_or(first.rows) & F.bool_or(second.rows)).alias("on_both_sides"),
        )
        .filter("on_both_sides")
        .drop("on_both_sides")
        .withColumn(
            "temp_difference",
            rounded_abs_diff(first_mean, second_mean).cast("decimal(8,2)"),
        )
        .withColumn("higher_temp_in", warmer_label)
    )


def compare_bays(wide_df: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Build the standard report comparing the two bays' mean temperatures in one year, deepest first."""
    first = ComparisonGroup(
        F.col("wb_name") == FIRST_BAY, FIRST_BAY_LABEL, "mean_first"
    )
    second = ComparisonGroup(F.col("wb_name") == SECOND_BAY, SECOND_BAY, "mean_second")
    temperatures = filter_readings(wide_df, year, TEMPERATURE, FIRST_BAY, SECOND_BAY)
    return compare_by_depth(temperatures, first, second).orderBy(F.desc("dpt_value_mt"))


def compare_years(wide_df: DataFrame, first_year: int, second_year: int) -> DataFrame:
    """Compare mean temperatures between two years, per waterbody and depth."""
    ts = F.col("mes_timestamp")
    groups = (
        ComparisonGroup(in_year(ts, year), str(year), f"mean_{year}")
        for year in (first_year, second_year)
    )
    return compare_by_depth(
        wide_df.filter(F.col("var_name") == TEMPERATURE), *groups, within=["wb_name"]
    )


def compute_stratification(wide_df: DataFrame) -> DataFrame:
    """Compute the top-to-bottom temperature drop and `step_depth` for each station and day with multiple depths.

    `step_depth` is the shallower of the two adjacent depths with the steepest temperature gradient between them.
    """
    station_day_key = [*STATION_KEY, "reading_date"]
    depth_means = (
        wide_df.filter(
            (F.col("var_name") == TEMPERATURE) & filled("mes_value", "mes_timestamp")
        )
        .groupBy(
            *STATION_KEY,
            date_of("mes_timestamp").alias("reading_date"),
            F.col("dpt_value_mt").alias("depth"),
        )
        .agg(exact_mean(F.col("mes_value")).alias("mean"))
    )
    depth_window = Window.partitionBy(*station_day_key).orderBy("depth")
    # The cast gives the quotient 22 decimal places, enough to distinguish any two different gradients.
    temp_change = F.abs(F.lead("mean").over(depth_window) - F.col("mean")).cast(
        "decimal(19,12)"
    )
    gradient = temp_change / (F.lead("depth").over(depth_window) - F.col("depth"))
    gradient_sort_key = F.when(
        F.isnotnull("gradient"), F.struct(-F.col("gradient"), "depth")
    )
    return (
        depth_means.withColumn("gradient", gradient)
        .groupBy(*station_day_key)
        .agg(
            F.count("*").alias("n_depths"),
            F.min("depth").alias("top_depth"),
            F.max("depth").alias("bottom_depth"),
            (F.min_by("mean", "depth") - F.max_by("mean", "depth"))
            .cast("decimal(8,2)")
            .alias("temp_drop"),
            F.min_by("depth", gradient_sort_key).alias("step_depth"),
        )
        .filter(F.col("n_depths") > 1)
    )
