"""Topic modelling of comments with latent Dirichlet allocation (LDA) over the full vocabulary.

Each word in each post has a distribution over topics (its responsibilities), updated from the post's other words and
the word's other occurrences using CVB0 (Asuncion et al., "On Smoothing and Inference for Topic Models", 2009).
Responsibilities are many times larger than the text, so they stay cached in blocks of whole posts. Only each block's
topic-word counts are shuffled, to the vocabulary shard that aggregates them and back. The number of blocks and shards
scales with the corpus, so there is no limit on post count or vocabulary size.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from operator import add, itemgetter

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.learning import theme_blocks
from brackish.learning.theme_blocks import POST_PRIOR
from brackish.scratch import materialize, materialize_measured, new_scratch_path

# Pickle the kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(theme_blocks)

# Updates are also small (but growing) before topics emerge, so require several consecutive stable iterations.
CONVERGENCE_PATIENCE = 5
MAX_ITERATIONS = 200
# Checkpoint interval for the responsibilities. A lost executor's blocks are recomputed from the last checkpoint.
CHECKPOINT_ITERATIONS = 20
# Use one block per core if each gets the minimum number of words. No block greatly exceeds the maximum.
MIN_BLOCK_WORDS, MAX_BLOCK_WORDS = 2**16, 2**21


def word_bags(posts: DataFrame, tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each post's `row_no` and its bag of `words` with stop words removed. A bag may be empty."""
    bags = (
        tokens.join(stop_words, "token", "left_anti")
        .groupBy("row_no")
        .agg(F.collect_list("token").alias("words"))
    )
    return (
        posts.select("row_no")
        .join(bags, "row_no", "left")
        .withColumn("words", F.coalesce("words", F.array()))
    )


def fit_theme_distributions(
    bags: DataFrame,
    themes: int = 6,
    n_top_words: int = 8,
    tolerance: float = 0.05,
    seed: int = 1,
) -> DataFrame:
    """Fit LDA and return one row per post and topic (`theme`), with its `leading_words` and `share` of the post.

    Shares sum to one per post and are uniform for posts without words. Training converges when the change in
    responsibilities is non-increasing and at most `tolerance` times their distance from the uniform distribution.
    """
    names = [f"theme_{topic}" for topic in range(themes)]
    bags, stats = materialize_measured(
        bags, "word-bags", n_words=F.zeroifnull(F.sum(F.array_size("words")))
    )
    parallelism = min(
        bags.sparkSession.sparkContext.defaultParallelism,
        stats["n_words"] // MIN_BLOCK_WORDS,
    )
    n_blocks = max(1, parallelism, math.ceil(stats["n_words"] / MAX_BLOCK_WORDS))
    words = bags.repartition(n_blocks, "row_no").selectExpr(
        "row_no", "explode(words) AS word"
    )
    term_counts = words.groupBy("row_no", "word").agg(F.count("*").alias("n"))
    # Initialise per (post, word) pair. One topic per word or per post would start near a spurious fixed point.
    initial_topic = F.pmod(F.xxhash64("row_no", "word", F.lit(seed)), F.lit(themes))
    post_topic_counts, word_topic_counts = _train(
        term_counts.withColumn("drawn", initial_topic), n_blocks, names, tolerance
    )

    smoothed_counts = [F.zeroifnull(F.sum(name)) + POST_PRIOR for name in names]
    total = F.zeroifnull(F.sum("n")) + themes * POST_PRIOR
    mixtures = (
        bags.select("row_no")
        .join(post_topic_counts, "row_no", "left")
        .groupBy("row_no")
    )
    mixtures = mixtures.agg(
        F.array(*smoothed_counts).alias("mix"), total.alias("total")
    )
    top_words = F.lit(_top_words(word_topic_counts, names, n_top_words)).cast(
        "array<array<string>>"
    )
    return mixtures.select("row_no", "total", F.posexplode("mix")).select(
        "row_no",
        (F.col("pos") + 1).alias("theme"),
        F.get(top_words, "pos").alias("leading_words"),
        (F.col("col") / F.col("total")).alias("share"),
    )


def _train(
    term_counts: DataFrame, n_blocks: int, names: Sequence[str], tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Run CVB0 on term counts partitioned by post. Return topic counts by post and per-block topic counts by word."""
    spark = term_counts.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))
    cached_rdds = []

    def cache(rdd: RDD) -> RDD:
        cached_rdds.append(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        return rdd

    def aggregate_block_stats() -> np.ndarray:
        return (
            blocks.values()
            .map(theme_blocks.summary)
            .fold(np.zeros(2 + len(names)), add)
        )

    def materialize_topic_counts(owner: str, key_col: str) -> DataFrame:
        rows = _combine_by_key(
            layouts, blocks, partial(theme_blocks.weight_rows, owner=owner)
        ).flatMap(itemgetter(1))
        schema = ", ".join(
            [
                term_counts.select(key_col).schema.toDDL(),
                "n bigint",
                *(f"{name} double" for name in names),
            ]
        )
        return materialize(
            spark.createDataFrame(rows, schema, verifySchema=False),
            f"themes-by-{owner}",
        )

    try:
        layouts = cache(_build_block_layouts(term_counts, n_blocks))
        shards = cache(
            _transpose(layouts.mapValues(itemgetter("words"))).mapValues(
                theme_blocks.number_words
            )
        )
        n_words = shards.values().keys().sum()
        blocks = cache(
            layouts.mapValues(partial(theme_blocks.first_division, themes=len(names)))
        )
        _, _, *totals = aggregate_block_stats()
        previous_delta, n_stable = math.inf, 0
        for iteration in range(1, MAX_ITERATIONS + 1):
            previous_blocks, blocks = blocks, cache(
                _run_iteration(blocks, shards, totals, n_words)
            )
            if iteration % CHECKPOINT_ITERATIONS == 0:
                blocks.checkpoint()
            delta, distance_from_uniform, *totals = aggregate_block_stats()
            previous_blocks.unpersist()
            n_stable = (
                n_stable + 1
                if delta <= min(previous_delta, tolerance * distance_from_uniform)
                else 0
            )
            if not (previous_delta := delta) or n_stable == CONVERGENCE_PATIENCE:
                break
        return materialize_topic_counts("post", "row_no"), materialize_topic_counts(
            "word", "word"
        )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _build_block_layouts(term_counts: DataFrame, n_blocks: int) -> RDD:
    """Build a `(block_id, layout)` pair for each non-empty partition of `term_counts`."""

    def build_partition_layout(block_id: int, rows: Iterable[tuple]) -> list[tuple]:
        layout = theme_blocks.build_block_layout(rows, n_blocks)
        return [(block_id, layout)] if layout["posts"] else []

    # Sort so that word indices are deterministic if a block is recomputed.
    rows = term_counts.withColumn(
        "shard", F.pmod(F.xxhash64("word"), F.lit(n_blocks))
    ).sortWithinPartitions("row_no", "word")
    return rows.rdd.mapPartitionsWithIndex(build_partition_layout).partitionBy(n_blocks)


def _transpose(rdd: RDD) -> RDD:
    """Shuffle `(sender, {receiver: payload})` records into `(receiver, {sender: payload})`, ordered by sender."""

    def key_by_receiver(record: tuple) -> list[tuple]:
        sender, payloads = record
        return [(receiver, (sender, payload)) for receiver, payload in payloads.items()]

    def group_by_receiver(messages: Iterable[tuple]) -> Iterable[tuple]:
        payloads = {}
        for receiver, (sender, payload) in sorted(
            messages, key=lambda message: message[1][0]
        ):
            payloads.setdefault(receiver, {})[sender] = payload
        return payloads.items()

    return (
        rdd.flatMap(key_by_receiver)
        .partitionBy(rdd.getNumPartitions())
        .mapPartitions(group_by_receiver, preservesPartitioning=True)
    )


def _combine_by_key(left: RDD, right: RDD, combine_fn: Callable) -> RDD:
    """Combine two RDDs that each have one value per key. A union of co-partitioned RDDs avoids a shuffle."""

    def combine_partition(records: Iterable[tuple]) -> list[tuple]:
        pairs = {}
        for key, value in records:
            pairs.setdefault(key, []).append(value)
        return [(key, combine_fn(*pair)) for key, pair in pairs.items()]

    return left.union(right).mapPartitions(
        combine_partition, preservesPartitioning=True
    )


def _run_iteration(
    blocks: RDD, shards: RDD, totals: Sequence[float], n_words: int
) -> RDD:
    """Run one CVB0 iteration, given each topic's expected token count and the vocabulary size."""
    global_counts = _combine_by_key(
        shards,
        _transpose(blocks.mapValues(theme_blocks.weights_by_shard)),
        theme_blocks.pool_weights,
    )
    return _combine_by_key(
        blocks,
        _transpose(global_counts),
        partial(theme_blocks.divide_anew, totals=totals, n_words=n_words),
    )


def _word_weights(
    word_topic_counts: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Return each word's frequency (`n_uses`) and expected count per topic, plus the totals over all words."""
    weights = word_topic_counts.groupBy("word").agg(
        F.sum("n").alias("n_uses"),
        *(F.sum(name).alias(f"word_{name}") for name in names),
    )
    totals = {column: F.zeroifnull(F.sum(column)) for column in weights.columns[1:]}
    return materialize_measured(weights, "word-weights", **totals)


def _top_words(
    word_topic_counts: DataFrame, names: Sequence[str], n_words: int
) -> list[list[str]]:
    """Return each topic's top words by count * log(lift), which down-weights words common to all topics."""
    weights, totals = _word_weights(word_topic_counts, names)
    topic_shares = F.lit(
        [totals[f"word_{name}"] / max(totals["n_uses"], 1) for name in names]
    )
    topic_weights = weights.select(
        "word",
        "n_uses",
        F.posexplode(F.array(weights.columns[2:])).alias("theme", "weight"),
    )
    lift = F.try_divide("weight", F.col("n_uses") * F.get(topic_shares, "theme"))
    relevance_window = Window.partitionBy("theme").orderBy(
        F.desc(F.col("weight") * F.log(lift)), "word"
    )
    top_words = topic_weights.withColumn(
        "rank", F.row_number().over(relevance_window)
    ).filter(F.col("rank") <= n_words)
    ranked = sorted(top_words.select("rank", "theme", "word").collect())
    return [
        [row.word for row in ranked if row.theme == topic]
        for topic in range(len(names))
    ]
