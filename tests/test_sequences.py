"""Compare blockwise operators with plain loops over whole series. Small blocks put most rows on a block boundary."""

import itertools
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from brackish.operators.intervals import find_overlapping_intervals
from brackish.operators.sequences import forward_fill, merge_runs, with_neighbours
from tests.support import assert_same_rows, make_df


def generate_series(seed: int, values: list) -> dict[int, list[tuple]]:
    """Generate series of widely varying lengths, each a sorted list of `(position, value)` tuples."""
    rng = random.Random(seed)
    return {
        series: [
            (position, rng.choice(values))
            for position in sorted(rng.sample(range(-200, 400), length))
        ]
        for series, length in enumerate([1, 2, 4, 5, 30, 500])
    }


def make_series_df(spark, all_series: dict[int, list[tuple]]):
    rows = [
        (series, *point) for series, points in all_series.items() for point in points
    ]
    return make_df(spark, rows, "series int, position int, value int")


@pytest.mark.parametrize("widths", [[], [1], [5], [4, 20]])
def test_merge_runs_is_independent_of_block_size(spark, widths):
    all_series = generate_series(1, [1, 1, 1, 2, None])
    expected = []
    for series, points in all_series.items():
        runs = []
        for position, value in points:
            if runs and runs[-1][2] == value and position - runs[-1][3] <= 2:
                runs[-1][3:] = position, runs[-1][4] + 1
            else:
                runs.append([series, position, value, position, 1])
        expected += [tuple(run) for run in runs if run[4] > 1]

    actual = merge_runs(
        make_series_df(spark, all_series).withColumns(
            {"until": F.col("position"), "n": F.lit(1)}
        ),
        ["series"],
        "position",
        blocks=[F.floor(F.col("position") / width) for width in widths],
        merged={"until": F.max, "n": F.sum},
        alike=["value"],
        continues=lambda previous: F.col("position") - previous("until") <= 2,
        keep=F.col("n") > 1,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("width", "reach"), [(1, 2), (7, 2), (50, 1), (9, 3)])
def test_with_neighbours_is_independent_of_block_size(spark, width, reach):
    all_series = generate_series(2, list(range(10)))
    expected = [
        (series, *points[i], [value for _, value in points[i - reach : i + reach + 1]])
        for series, points in all_series.items()
        for i in range(reach, len(points) - reach)
        if points[i - reach][1] > 4
    ]
    block = F.floor(F.col("position") / width)
    predicate = F.col("neighbourhood")[0] > 4
    actual = with_neighbours(
        make_series_df(spark, all_series),
        ["series"],
        "position",
        block,
        "value",
        reach,
        predicate,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("max_hours", [0, 6, 50])
def test_forward_fill_uses_latest_value_within_max_age(spark, max_hours):
    def to_timestamp(hours: int) -> datetime:
        return datetime(1970, 1, 1) + timedelta(hours=hours)

    rows, expected = [], []
    for series, points in generate_series(3, [None] * 8 + [1, 2]).items():
        for hour, value in points:
            candidates = [
                (v, to_timestamp(h))
                for h, v in points
                if v is not None and hour - max_hours <= h <= hour
            ]
            rows.append((series, to_timestamp(hour), value))
            expected.append(
                (
                    series,
                    to_timestamp(hour),
                    *(candidates[-1] if candidates else (None, None)),
                )
            )
    points = make_df(spark, rows, "series int, time timestamp_ntz, value int")
    assert_same_rows(
        forward_fill(points, ["series"], "time", "value", timedelta(hours=max_hours)),
        expected,
    )


def test_sweep_line_finds_same_overlaps_as_brute_force(spark):
    rng = random.Random(4)
    starts = [
        (rng.choice([0, 0, rng.randrange(30)]), rng.choice("abc"), rng.randrange(100))
        for _ in range(250)
    ]
    intervals = {
        (owner, place, start, start + rng.choice([0, 1, 5, 30]))
        for owner, place, start in starts
    }

    def to_date_interval(interval: tuple) -> tuple:
        return (
            *interval[:2],
            *(date(2020, 1, 1) + timedelta(days=day) for day in interval[2:]),
        )

    expected = []
    for interval in intervals:
        owner, place, start, end = interval
        overlaps = [
            range(max(start, s), min(end, e) + 1)
            for o, p, s, e in intervals
            if o == owner and p != place
        ]
        if any(overlaps):
            expected.append(
                (
                    *to_date_interval(interval),
                    sum(map(bool, overlaps)),
                    len(set(itertools.chain(*overlaps))),
                )
            )
    df = make_df(
        spark,
        map(to_date_interval, intervals),
        "owner int, place string, first date, last date",
    )
    assert_same_rows(
        find_overlapping_intervals(df, "owner", ["place"], "first", "last"), expected
    )
