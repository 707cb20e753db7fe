"""Compute corpus word counts and per-text unigram probabilities without shuffling every word.

The most frequent words are broadcast for map-side lookup. Only rare words are joined to the full count table, which
keeps the join small and free of hot keys. Words are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.llm.arrays import find_sorted, to_list_column, row_sums, run_offsets
from brackish.llm.batches import Batches, chunk_batches
from brackish.llm.words import Words, split_lowered
from brackish.scratch import materialize_measured

BROADCAST_WORDS = 2**20
WORD_TALLY_SIZE = 2**21
WORD_SUMS = "n_words long, n_frequent long, log_counts double, rare_words array<long>"


@dataclass(frozen=True)
class WordCounts:
    """Corpus word frequencies, stored in `table` as `(word, count)`.

    Words with a count of at most `rare_count` are rare. Each text also contributes one end-of-text token.
    """

    table: DataFrame
    rare_count: int
    n_words: int
    n_distinct: int
    n_texts: int

    def shared_lookup(self) -> Callable[[Words], dict]:
        """Broadcast the frequent words and return an executor-side function mapping tokenized texts to `WORD_SUMS`.

        The function aggregates each text's frequent words and lists its rare words.
        """
        frequent_words = (
            self.table.filter(F.col("count") > self.rare_count)
            .toArrow()
            .sort_by("word")
        )
        lookup = frequent_words["word"].to_numpy(), np.log10(
            frequent_words["count"].to_numpy() + 1
        )
        broadcast_lookup = self.table.sparkSession.sparkContext.broadcast(lookup)

        def compute_word_sums(words: Words) -> dict:
            frequent_hashes, frequent_log_counts = broadcast_lookup.value
            is_frequent, positions = find_sorted(frequent_hashes, words.hashes)
            log_counts = np.zeros(len(is_frequent))
            log_counts[is_frequent] = frequent_log_counts[positions]
            rare_indices = np.flatnonzero(~is_frequent[words.codes])
            rare_offsets = np.searchsorted(rare_indices, words.offsets)
            return {
                "n_words": np.diff(words.offsets),
                "n_frequent": np.diff(words.offsets - rare_offsets),
                "log_counts": row_sums(log_counts[words.codes], words.offsets),
                "rare_words": to_list_column(
                    words.hashes[words.codes[rare_indices]], rare_offsets
                ),
            }

        return compute_word_sums

    def with_base_scores(
        self, word_sums: DataFrame, rare_words: DataFrame
    ) -> DataFrame:
        """Add `n_tokens`, `n_known`, `train_tokens` and the Laplace-smoothed `base_score` to per-text `WORD_SUMS`.

        The rare word lists are passed separately in `rare_words`, with `row` as the join key.
        """
        rare_sums = (
            rare_words.select("row", F.explode("rare_words").alias("word"))
            .join(self.table.filter(F.col("count") <= self.rare_count), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.expr("sum(log10(count + 1)) AS rare_log_counts"),
            )
        )
        n_tokens = F.col("n_words") + 1
        has_end_token = int(self.n_texts > 0)
        train_tokens = self.n_words + self.n_texts
        vocab_size = self.n_distinct + has_end_token
        log_counts = (
            F.col("log_counts")
            + F.zeroifnull("rare_log_counts")
            + math.log10(self.n_texts + 1)
        )
        return word_sums.join(rare_sums, "row", "left").withColumns(
            {
                "n_tokens": n_tokens,
                "n_known": F.col("n_frequent") + F.zeroifnull("n_rare") + has_end_token,
                "train_tokens": F.lit(train_tokens).cast("long"),
                "base_score": log_counts
                - n_tokens * math.log10(train_tokens + vocab_size + 1),
            }
        )


def count_words(texts: DataFrame, broadcast_words: int = BROADCAST_WORDS) -> WordCounts:
    """Count the ASCII-lowercased words in the `text` column. At most `broadcast_words` are treated as frequent."""
    partial_counts = texts.select("text").mapInArrow(
        _count_partition_words, "word long, count long"
    )
    counts, metrics = materialize_measured(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        "word-counts",
        n_words=F.zeroifnull(F.sum("count")),
        n_distinct=F.count("*"),
    )
    # A corpus of n words has fewer than sqrt(2n) distinct counts, so this unpartitioned window is small.
    cumulative_words = F.sum("words").over(Window.orderBy(F.desc("count")))
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .withColumn("rank", cumulative_words)
    )
    rare_count = (
        histogram.filter(F.col("rank") > broadcast_words)
        .agg(F.zeroifnull(F.max("count")))
        .first()[0]
    )
    return WordCounts(counts, rare_count, n_texts=texts.count(), **metrics)


def _count_partition_words(batches: Batches) -> Batches:
    """Pre-aggregate word counts within a partition, flushing whenever the buffer reaches `WORD_TALLY_SIZE` words."""
    hashes = counts = np.empty(0, np.int64)
    for batch in chunk_batches(batches, "text"):
        if len(hashes) >= WORD_TALLY_SIZE:
            yield pa.record_batch({"word": hashes, "count": counts}).filter(counts > 0)
            hashes = counts = np.empty(0, np.int64)
        words = split_lowered(batch["text"])
        hashes = np.concatenate([hashes, words.hashes])
        counts = np.concatenate(
            [counts, np.bincount(words.codes, minlength=len(words.hashes))]
        )
        order = np.argsort(hashes, kind="stable")
        group_offsets = run_offsets(hashes[order])
        hashes = hashes[order[group_offsets[:-1]]]
        counts = row_sums(counts[order], group_offsets)
    yield pa.record_batch({"word": hashes, "count": counts}).filter(counts > 0)
