"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Pieces are randomly assigned to pools of bounded size, and each pool is bin-packed independently. A pool has the same
length distribution as the corpus, so packing it separately wastes about half a sequence in several thousand.
"""

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    to_binary_column,
    concat_ranges,
)
from brackish.llm.batches import Batches, map_groups, chunk_batches
from brackish.llm.bins import best_fit, improve_by_swaps
from brackish.llm.frames import repartition_small_corpus, unique_column_name
from brackish.llm.subwords import broadcast_encoder, load_tokenizer_definition
from brackish.scratch import materialize_measured

CAPACITY = 2048
POOL_PIECES = 8192
# Smaller than the default chunk size, since each worker also holds the tokenizer and its word cache.
TEXT_CHUNK_BYTES = 2**20


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents `(doc_id, text)` into `(doc_id, piece, start, length, ids)`.

    `eos_id` is appended to each document's token ids, so a null or empty text yields only that id. Documents longer
    than `capacity` are split into full pieces and a remainder. `ids` holds little-endian unsigned 32-bit integers.
    Every row is treated as a document, including duplicates and rows with a null id. Extra columns are ignored, and
    empty input produces no pieces.
    """
    encode = broadcast_encoder(
        docs.sparkSession, load_tokenizer_definition(tokenizer_file)
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "text", TEXT_CHUNK_BYTES):
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            sizes = np.diff(offsets) + 1
            n_pieces = -(-sizes // capacity)
            row_indices = lengths_to_row_indices(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                sizes[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_column(ids, lengths_to_offsets(lengths)),
                }
            )

    texts = repartition_small_corpus(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, so that a sequence's pieces are contiguous from offset 0.

    Raises `ValueError` unless every `length` is between 1 and `capacity`. Extra columns are preserved, but existing
    `sequence_id` and `offset` columns are replaced. Pools are assigned by hashing each row's stored position, so
    duplicate rows are distributed like any others.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pool_col = unique_column_name(pieces, "pool")
    materialized, counts = materialize_measured(
        pieces.withColumn(pool_col, F.monotonically_increasing_id()),
        "pieces",
        pieces=F.count("*"),
        fitting=F.count_if(F.col("length").between(1, capacity)),
    )
    if counts["fitting"] < counts["pieces"]:
        raise ValueError(
            f"{counts['pieces'] - counts['fitting']} pieces have no length from 1 to {capacity}."
        )
    n_pools = max(1, math.ceil(counts["pieces"] / pool_pieces))

    def pack_pool(batch: pa.RecordBatch) -> Batches:
        bin_indices, offsets = _assign_bins(batch["length"].to_numpy(), capacity)
        sequence_ids = bin_indices * n_pools + batch[pool_col][0].as_py()
        yield batch.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    pooled = materialized.withColumn(
        pool_col, F.pmod(F.xxhash64(pool_col), F.lit(n_pools))
    )
    schema = f"{pooled.schema.toNullable().toDDL()}, sequence_id long, offset long"
    return map_groups(pooled, [pool_col], pack_pool, schema).drop(pool_col)


def _assign_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the lengths and return each item's bin index and offset within its bin."""
    bins = improve_by_swaps(best_fit(lengths.tolist(), capacity), capacity)
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    n_items = np.array([len(items) for items in bins])
    bin_indices = lengths_to_row_indices(n_items)
    starts = lengths_to_offsets(slot_lengths)
    offsets = starts[:-1] - starts[lengths_to_offsets(n_items)][bin_indices]
    slot_indices = np.empty(len(lengths), np.int64)
    slot_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    return bin_indices[slot_indices], offsets[slot_indices]


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into `(sequence_id, length, ids, doc_ids, offsets)`.

    The offsets mark the attention boundaries between pieces.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_sequences(
    docs: DataFrame, capacity: int = CAPACITY, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    return assemble_sequences(
        pack_pieces(
            tokenize_into_pieces(docs, capacity, tokenizer_file=tokenizer_file),
            capacity,
        )
    )


def build_packing_layout(
    docs: DataFrame, capacity: int = CAPACITY, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign document pieces to sequences, replacing `ids` with an `ids_crc32` checksum to avoid shuffling tokens."""
    pieces = tokenize_into_pieces(docs, capacity, tokenizer_file=tokenizer_file)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
