"""Mix sources to target weights using weighted fair queueing, with built-in Spark functions only.

Each source queues its documents in shuffled order, repeating for multiple epochs if needed. A document's virtual
finish time is the source's cumulative size divided by its target. When sorted by finish time, every contiguous range
of the mix contains the sources in their target proportions, so the mix can simply be truncated at the budget.

Edge cases: a null source is treated as a regular source. Rows with the same source and id, including nulls, count as
one document of their total size and are sampled together. Documents without words are never sampled. An empty corpus
produces an empty mix. Documents are never truncated, and extra columns may have any name. Ties are broken by source
and id, so the result depends on the rows and the seed, not on row order or partitioning.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.llm.frames import join_lookup, materialize_lookup
from brackish.llm.words import word_count
from brackish.operators.keys import assign_keys
from brackish.scratch import materialize, materialize_measured

# Cumulative sums are computed within 2**RANGE_BITS ranges and then offset, which spreads a skewed source across groups.
RANGE_BITS = 12
MAX_EPOCHS = 3

Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that assigns the given weights by source name and excludes all other sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "named string, weight double"
        )
        return sources.join(weights_df, F.expr("source <=> named"), "left").drop(
            "named"
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float] = (1, 2, 3)) -> Weighting:
    """Return a weighting that assigns weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = assign_keys(sources.orderBy(F.asc_nulls_last("source")), "number")
        weight = F.lit([float(value) for value in cycle])[
            ((F.col("number") - 1) % len(cycle)).cast("int")
        ]
        return numbered.withColumn("weight", weight).drop("number")

    return add_weights


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources.

    `sizes` has columns `(doc_id, source, size)` and `sources` has `(source, source_size, weight, target)`.
    `draws` holds the sampled documents as `(doc_id, source, size, epoch, finish, position)`, where `position` is the
    number of words that precede the sample in the mix.
    """

    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def _copies(self) -> DataFrame:
        return self.draws.groupBy(_document_key().alias("key")).agg(
            F.count("*").alias("copies")
        )

    def report(self) -> DataFrame:
        """Return `(doc_id, size, source_size, target, taken, source, copies)` for every document, sampled or not."""
        with_copies, copies_col = join_lookup(
            self.sizes, _document_key(), self._copies()
        )
        with_copies = with_copies.withColumn("copies", F.zeroifnull(copies_col))
        enriched = with_copies.join(
            self.sources.withColumnRenamed("source", "named"),
            F.expr("source <=> named"),
        )
        return enriched.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus with all input columns, with one copy of a row for each time it was sampled."""
        joined, copies_col = join_lookup(
            docs,
            _document_key(),
            materialize_lookup(self._copies(), "copies", _source_bytes()),
        )
        return joined.withColumn(
            copies_col, F.explode(F.sequence(F.lit(1), copies_col))
        ).drop(copies_col)

    def in_order(self, docs: DataFrame, position_column: str = "position") -> DataFrame:
        """Like `apply`, but range-sorted into training order, which requires a shuffle of the sampled texts.

        Each row's position in the mix is written to `position_column`, replacing any existing column of that name.
        """
        # A document is sampled at most once per epoch, which bounds the size of these lists.
        by_document = self.draws.groupBy(_document_key().alias("key")).agg(
            F.collect_list("position").alias("at")
        )
        by_document = materialize_lookup(
            by_document, "positions", _source_bytes() + F.size("at") * 8
        )
        joined, lookup_col = join_lookup(docs, _document_key(), by_document)
        return (
            joined.withColumn(position_column, F.explode(lookup_col))
            .drop(lookup_col)
            .orderBy(position_column)
        )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> Mix:
    """Sample documents `(doc_id, text, source)` up to `budget` words, which defaults to the corpus word count.

    `weighting` adds a `weight` column to the sources table; null or negative weights count as 0. Each source's target
    is capped at `max_epochs` times its size. Every source ends within one document of its target, and the mix stays
    within the budget.
    """
    sizes = docs.groupBy("doc_id", "source").agg(
        F.sum(word_count("text")).alias("size")
    )
    sizes, metrics = materialize_measured(
        sizes, "sizes", total=F.zeroifnull(F.sum("size"))
    )
    budget = metrics["total"] if budget is None else budget
    weighted = weighting(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted = materialize(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
    )
    sources = compute_capped_targets(weighted, budget, max_epochs)
    queued = materialize(
        _compute_finish_times(sizes, sources, max_epochs, seed), "queues"
    )
    return Mix(
        sizes,
        sources,
        _sort_by_finish_time(queued).filter(
            F.col("position") + F.col("size") <= budget
        ),
    )


def compute_capped_targets(
    sources: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing any excess over a source's cap to the others."""
    weight = F.col("weight")
    max_words = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, max_words))),
            F.sum(F.when(~is_capped, weight).cast("decimal(38,18)")),
        ).first()
        next_words_per_weight = (
            (budget - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else math.inf
        )
        if next_words_per_weight == math.inf:
            return sources.withColumn("target", max_words.cast("double"))
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_words, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _document_key() -> Column:
    return F.struct("doc_id", "source")


def _source_bytes() -> Column:
    """Return the byte length of the source name in a lookup table keyed by document."""
    return F.zeroifnull(F.octet_length("key.source"))


def _preceding_size_sum(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _compute_finish_times(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Compute virtual finish times per source, up to and including the document that reaches the source's target."""
    shuffled = (
        sizes.filter("size > 0")
        .withColumn("lot", F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(2**63 - 1))
        .withColumn(
            "stretch",
            F.struct("source", F.shiftright("lot", 63 - RANGE_BITS).alias("range")),
        )
    )
    range_starts = (
        shuffled.groupBy("stretch")
        .agg(F.sum("size").alias("size"))
        .select(
            "stretch",
            _preceding_size_sum(["stretch.source"], ["stretch.range"]).alias(
                "stretch_start"
            ),
        )
        .join(sources, F.expr("stretch.source <=> source"))
        .drop("source")
    )
    start = F.expr("epoch * source_size + stretch_start + within_stretch")
    return (
        shuffled.withColumn(
            "within_stretch", _preceding_size_sum(["stretch"], ["lot", "doc_id"])
        )
        .join(range_starts, "stretch")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .filter(start < F.col("target"))
        .select(
            "doc_id",
            "source",
            "size",
            "epoch",
            F.try_divide(start + F.col("size"), "target").alias("finish"),
        )
    )


def _sort_by_finish_time(queued: DataFrame) -> DataFrame:
    """Range-sort by finish time and add the cumulative size of the preceding rows as `position`.

    Fair queueing distributes words evenly over finish times up to 1, so equal-width ranges are balanced. Only a
    source's last document can finish later; those times are compressed into the interval from 1 to 2, which bounds
    the size of the broadcast offsets table.
    """
    bounded_finish = F.expr("if(finish <= 1, finish, 2 - 1 / finish)")
    bucketed = queued.withColumn("range", F.floor(bounded_finish * 2**RANGE_BITS))
    totals = bucketed.groupBy("range").agg(F.sum("size").alias("size"))
    range_starts = totals.select(
        "range", _preceding_size_sum([], ["range"]).alias("range_start")
    )
    return (
        bucketed.repartitionByRange("range")
        .withColumn(
            "position",
            _preceding_size_sum(["range"], ["finish", "source", "epoch", "doc_id"]),
        )
        .join(F.broadcast(range_starts), "range")
        .select(
            *queued.columns,
            (F.col("range_start") + F.col("position")).alias("position")
        )
    )
