import random
from collections import defaultdict

from pyspark.sql import functions as F

from brackish.quality import estimates, queries
from brackish.sources.tables import read_table
from tests.support import make_df, make_reading


def test_approx_quantiles_are_group_values_within_one_percent_rank_error(spark):
    rng = random.Random(9)
    large_group = [rng.randint(-99_999, 99_999) / 1000 for _ in range(20_000)]
    groups = {"large": large_group, "tied": [1] * 95 + [2] * 5, "": [0.001]}
    rows = [
        make_reading(waterbody=name, value=value)
        for name, values in groups.items()
        for value in [*values, None]
    ]
    result = estimates.estimate_quantiles(
        make_df(spark, [*rows, make_reading(units=None)], "readings").repartition(6)
    ).collect()
    assert {row.waterbody: row.n_values for row in result} == {
        name: len(values) for name, values in groups.items()
    }
    for row in result:
        values = groups[row.waterbody]
        for quantile, estimate in zip(
            (0.05, 0.5, 0.95), map(float, (row.p05, row.p50, row.p95))
        ):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * len(values) - 1
            )


def test_approx_distinct_counts_are_within_five_percent_on_edge_cases(
    spark, awkward_dir
):
    values = defaultdict(list)
    for row in read_table(spark, awkward_dir, "readings").collect():
        for period in ("all", str(row.timestamp.year) if row.timestamp else "unknown"):
            for name, value in row.asDict().items():
                values[period, name] += [] if value is None else [value]
    result = queries.approx_distinct_profile(spark, awkward_dir).collect()
    assert {row[:2]: row.non_null for row in result} == {
        key: len(non_nulls) for key, non_nulls in values.items()
    }
    for row in result:
        exact_count = len(set(values[row[:2]]))
        assert abs(row.n_distinct - exact_count) <= 0.05 * exact_count


def test_merged_sketches_count_shared_values_once(spark):
    df = spark.range(300_000).selectExpr(
        "id % 100001 AS value", "string(id % 2) AS half"
    )
    result = (
        estimates.estimate_distinct_counts(df, F.col("half"))
        .filter("column_name = 'value'")
        .collect()
    )
    assert len(result) == 3 and all(
        abs(row.n_distinct - 100_001) <= 5000 for row in result
    )
