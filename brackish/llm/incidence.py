"""Sparse set-by-shingle incidence matrix of a corpus, reduced to the entries that affect overlaps of distinct sets.

The matrix is shuffled once, in column blocks. Each block drops its singleton columns, which are the vast majority, and
merges columns with identical rows into one weighted column. A shared passage thus becomes a single column.

A very frequent shingle would skew its block. These hot shingles are detected up front, and their entries are spread
across all blocks and emitted unmerged. The choice of hot shingles affects only load balancing, never the result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.llm.arrays import (
    find_sorted,
    to_list_column,
    lengths_to_offsets,
    to_binary_column,
    from_binary_column,
    concat_ranges,
    row_sums,
    run_offsets,
    splitmix64,
)
from brackish.llm.batches import Batches, map_groups, chunk_batches
from brackish.llm.shingles import shingle_sets
from brackish.scratch import materialize_measured

TEXT_CHUNK_BYTES = 2**21
BLOCK_ENTRIES = 2**21
MIN_BLOCKS = 64
HOT_SETS = 2000
# Caps the broadcast size. A shingle beyond this rank accounts for less than a millionth of the matrix.
MAX_HOT_SHINGLES = 2**20

_ENTRY_SCHEMA = "key long, column long, n_sets long, anchor long, weight long"


def build_shingle_matrix(
    texts: DataFrame, n_words: int, hot_sets: int = HOT_SETS
) -> tuple[DataFrame, DataFrame]:
    """From `(doc_id, text)`, build `(doc_id, key, n_shingles)` and the entries `(key, column, n_sets, anchor, weight)`.

    `key` identifies a shingle set. `n_sets` and `anchor` depend only on the column: its row count (estimated for hot
    columns) and a min-hash of its rows. An entry may be split across several records, whose weights must be summed.
    """
    profiles, metrics = materialize_measured(
        _profile_texts(texts, n_words),
        "shingle-sets",
        entries=F.zeroifnull(F.sum("n_shingles")),
    )
    sc = texts.sparkSession.sparkContext
    n_full_blocks = math.ceil(metrics["entries"] / BLOCK_ENTRIES)
    n_blocks = max(n_full_blocks, MIN_BLOCKS)
    n_tasks = max(n_full_blocks, min(sc.defaultParallelism, MIN_BLOCKS))
    hot_bc = sc.broadcast(_find_hot_shingles(profiles, hot_sets))

    def partition_batches(batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "text", TEXT_CHUNK_BYTES):
            yield _partition_entries(
                *shingle_sets(batch["text"], n_words).entries(),
                hot_bc.value[0],
                n_blocks
            )

    packed = texts.select("text").mapInArrow(
        partition_batches, "block long, keys binary, sizes binary, shingles binary"
    )
    entries = map_groups(
        packed,
        ["block"],
        lambda block: _reduce_block(block, *hot_bc.value),
        _ENTRY_SCHEMA,
        n_tasks,
    )
    return profiles.select("doc_id", "key", "n_shingles"), entries


def _profile_texts(texts: DataFrame, n_words: int) -> DataFrame:
    """Compute each text's set key and size. A chunk's first row also lists shingles seen over twice in that chunk."""

    def profile_batches(batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "text", TEXT_CHUNK_BYTES):
            sets = shingle_sets(batch["text"], n_words)
            shingles, counts = np.unique(sets.entries()[1], return_counts=True)
            is_frequent = counts > 2
            list_offsets = np.minimum(np.arange(len(batch) + 1), 1) * is_frequent.sum()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": sets.keys(),
                    "n_shingles": np.diff(sets.offsets),
                    "shingle": to_list_column(shingles[is_frequent], list_offsets),
                    "n_sets": to_list_column(counts[is_frequent], list_offsets),
                }
            )

    return texts.mapInArrow(
        profile_batches,
        "doc_id long, key long, n_shingles long, shingle array<long>, n_sets array<long>",
    )


def _find_hot_shingles(
    profiles: DataFrame, hot_sets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hot shingles and the approximate number of sets containing each."""
    chunk_counts = profiles.select(F.inline(F.arrays_zip("shingle", "n_sets")))
    totals = (
        chunk_counts.groupBy("shingle")
        .agg(F.sum("n_sets").alias("n_sets"))
        .filter(F.col("n_sets") >= hot_sets)
    )
    totals, metrics = materialize_measured(
        totals, "hot-shingles", entries=F.zeroifnull(F.sum("n_sets"))
    )
    table = (
        totals.filter(F.col("n_sets") > metrics["entries"] // MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return table["shingle"].to_numpy(), table["n_sets"].to_numpy()


def _partition_entries(
    keys: np.ndarray, shingles: np.ndarray, hot_shingles: np.ndarray, n_blocks: int
) -> pa.RecordBatch:
    """Pack the entries into one row per block, holding its shingles and their run-length encoded set keys."""
    blocks = np.where(find_sorted(hot_shingles, shingles)[0], keys, shingles) % n_blocks
    order = np.argsort(blocks.astype(np.min_scalar_type(n_blocks)), kind="stable")
    blocks, keys = blocks[order], keys[order]
    block_offsets = run_offsets(blocks)
    key_offsets = run_offsets(blocks, keys)
    block_run_offsets = np.searchsorted(key_offsets, block_offsets)
    return pa.record_batch(
        {
            "block": blocks[block_offsets[:-1]],
            "keys": to_binary_column(keys[key_offsets[:-1]], block_run_offsets),
            "sizes": to_binary_column(
                np.diff(key_offsets).astype(np.int32), block_run_offsets
            ),
            "shingles": to_binary_column(shingles[order], block_offsets),
        }
    )


def _reduce_block(
    block: pa.RecordBatch, hot_shingles: np.ndarray, hot_counts: np.ndarray
) -> Batches:
    shingles, _ = from_binary_column(block["shingles"], np.int64)
    order = np.argsort(shingles)
    shingles = shingles[order]
    equals_next = shingles[1:] == shingles[:-1]
    keep_mask = np.append(equals_next, False) | np.append(False, equals_next)
    keep_mask[find_sorted(shingles, hot_shingles)[1]] = True
    run_ids = (
        np.searchsorted(
            lengths_to_offsets(from_binary_column(block["sizes"], np.int32)[0]),
            order[keep_mask],
            "right",
        )
        - 1
    )
    keys = from_binary_column(block["keys"], np.int64)[0][run_ids]
    shingles = shingles[keep_mask]

    # Deduplicate: identical texts in different chunks emit the same entries.
    order = np.lexsort([keys, shingles])
    distinct_idx = order[run_offsets(shingles[order], keys[order])[:-1]]
    keys = keys[distinct_idx]
    shingles = shingles[distinct_idx]

    is_hot, hot_idx = find_sorted(hot_shingles, shingles)
    # Hot columns get the smallest anchors, rarest first, so that sets sharing one get the same anchor.
    anchors = np.iinfo(np.int64).min + np.argsort(np.argsort(hot_counts, kind="stable"))
    yield _entries(
        keys[is_hot],
        shingles[is_hot],
        hot_counts[hot_idx],
        anchors[hot_idx],
        np.ones_like(hot_idx),
    )
    yield _merge_columns(keys[~is_hot], run_offsets(shingles[~is_hot]))


def _merge_columns(keys: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    """Merge identical multi-row columns. A column's id is a hash of its rows, so ids also match across blocks."""
    shared = np.flatnonzero(np.diff(offsets) > 1)
    column_ids, first_idx, weights = np.unique(
        row_sums(splitmix64(keys), offsets)[shared],
        return_index=True,
        return_counts=True,
    )
    starts = offsets[shared[first_idx]]
    row_counts = np.diff(offsets)[shared[first_idx]]
    column_fields = (
        np.repeat(values, row_counts)
        for values in (column_ids, row_counts, keys[starts], weights)
    )
    return _entries(keys[concat_ranges(starts, row_counts)], *column_fields)


def _entries(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), ["key", "column", "n_sets", "anchor", "weight"]
    )
