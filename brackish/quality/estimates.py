"""Single-pass estimates from mergeable sketches, for profiling data that is too large to count or sort exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def estimate_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per waterbody, variable and unit. Each is an observed value."""
    group_cols = ["waterbody", "variable", "units"]
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return (
        readings.filter(filled(*group_cols, "value"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(
                "value", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .select(
            *group_cols,
            "n_values",
            *(F.col("quantiles")[i].alias(name) for i, name in enumerate(quantiles))
        )
    )


def estimate_distinct_counts(df: DataFrame, period: Column) -> DataFrame:
    """Return the exact non-null count and approximate distinct count per period and column.

    The 'all' period is computed by merging the per-period sketches, so each value is sketched only once.
    """

    def summarize_column(name: str) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), DISTINCT_SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null"),
            sketch.alias("sketch"),
        )

    return (
        df.groupBy(period.alias("period"))
        .agg(F.array(*map(summarize_column, df.columns)).alias("summaries"))
        .select("period", F.inline("summaries"))
        .withColumn("period_name", F.explode(F.array("period", F.lit("all"))))
        .groupBy("period_name", "column_name")
        .agg(
            F.sum("non_null").alias("non_null"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
        )
    )
