"""Score documents with a self-attention language model trained on the corpus itself, and with a unigram baseline.

The texts are scanned twice: once to count words, and once to materialize each document's subword ids. Training and
scoring read the materialized ids.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.llm.adam import Adam
from brackish.llm.arrays import to_binary_column, from_binary_column
from brackish.llm.attention import Architecture, AttentionModel, init_model
from brackish.llm.batches import Batches, chunk_batches, sum_over_partitions
from brackish.llm.frames import repartition_small_corpus
from brackish.llm.subwords import (
    broadcast_encoder,
    load_tokenizer_definition,
    vocabulary_size,
)
from brackish.llm.word_counts import BROADCAST_WORDS, WORD_SUMS, WordCounts, count_words
from brackish.llm.words import split_words
from brackish.scratch import materialize

# Training runs for one epoch, split into phases of (fraction of documents, learning rate, batch size).
PHASES = ((1 / 16, 0.03, 128), (3 / 16, 0.02, 384), (3 / 4, 0.01, 640))
# Averaging many short training runs gives a worse model than averaging a few long ones.
MIN_TOKENS_PER_TASK = 2**21

_FIXED_POINT = 2**20


def score_documents(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    tokenizer_file: str | None = None,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Train on the rows `(doc_id, text, held_out)` where `held_out` is not true, then score every text in full.

    Returns `(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, n_subwords)`. `score` is the text's
    log10 probability under the attention model, and `base_score` is its log10 probability under a word unigram
    baseline with add-one smoothing.

    ASCII letters are lowercased, null texts are treated as empty, and an EOS token is appended to each text. Every row
    is counted and scored, including duplicates and rows with a null id. Without training data, all tokens are equally
    likely. Extra columns are ignored, and empty input produces no scores.
    """
    texts = docs.selectExpr(
        "cast(doc_id AS long) AS doc_id",
        "coalesce(held_out, false) AS held_out",
        "text",
    )
    texts = repartition_small_corpus(texts)
    counts = count_words(texts.filter("NOT held_out"), broadcast_words)
    encoded, vocab_size = encode_documents(texts, counts, tokenizer_file)
    model = train_attention(encoded.filter("NOT held_out"), vocab_size, architecture)
    scored = counts.with_base_scores(
        score_encoded(encoded.drop("rare_words"), model), encoded
    )
    baseline_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scored.select("doc_id", "held_out", *baseline_cols, "score", "n_subwords")


def encode_documents(
    texts: DataFrame, counts: WordCounts, tokenizer_file: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize each text's `ids`, `WORD_SUMS` and `row` id. Also return the vocabulary size, including EOS."""
    definition = load_tokenizer_definition(tokenizer_file)
    encode = broadcast_encoder(texts.sparkSession, definition)
    eos_id = vocabulary_size(definition)
    compute_word_sums = counts.shared_lookup()

    def tokenize(batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "text"):
            lowercased = pc.ascii_lower(batch["text"])
            ids, offsets = encode(lowercased, words := split_words(lowercased))
            ids_with_eos = np.insert(
                ids.astype(_id_type(eos_id + 1)), offsets[1:], eos_id
            )
            ids = to_binary_column(ids_with_eos, offsets + np.arange(len(offsets)))
            passthrough_cols = {name: batch[name] for name in ("doc_id", "held_out")}
            yield pa.record_batch(
                {**passthrough_cols, "ids": ids, **compute_word_sums(words)}
            )

    encoded = texts.mapInArrow(
        tokenize, f"doc_id long, held_out boolean, ids binary, {WORD_SUMS}"
    )
    return (
        materialize(
            encoded.withColumn("row", F.monotonically_increasing_id()), "subwords"
        ),
        eos_id + 1,
    )


def _id_type(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size)


def train_attention(
    encoded: DataFrame, vocab_size: int, architecture: Architecture = Architecture()
) -> AttentionModel:
    """Train on all encoded tokens using local gradient descent and parameter averaging (McDonald et al., 2010).

    In each phase, every task trains a copy of the same model on its own partition, and the results are averaged. Only
    model parameters and token counts are exchanged; their sizes are determined by the architecture and the tokenizer.
    """

    def count_tokens(batches: Batches) -> np.ndarray:
        id_chunks = (
            from_binary_column(batch["ids"], _id_type(vocab_size))[0]
            for batch in chunk_batches(batches, "ids")
        )
        return sum(
            (np.bincount(chunk, minlength=vocab_size) for chunk in id_chunks),
            np.zeros(vocab_size, np.int64),
        )

    token_counts = sum_over_partitions(encoded.select("ids"), count_tokens, vocab_size)
    model = init_model(architecture, token_counts)
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) / 2**20
    start = 0.0
    for fraction, learning_rate, batch_size in PHASES:
        n_tasks = max(1, int(fraction * token_counts.sum()) // MIN_TOKENS_PER_TASK)
        phase_docs = (
            encoded.filter(
                (hash_fraction >= start) & (hash_fraction < start + fraction)
            )
            .select("ids")
            .coalesce(n_tasks)
        )
        model = _train_local_and_average(phase_docs, model, learning_rate, batch_size)
        start = start + fraction
    return model


def _train_local_and_average(
    encoded: DataFrame, model: AttentionModel, learning_rate: float, batch_size: int
) -> AttentionModel:
    def train_partition(batches: Batches) -> np.ndarray:
        replica = replace(
            model,
            parameters={name: value.copy() for name, value in model.parameters.items()},
        )
        optimiser = Adam(replica.parameters)
        for batch in chunk_batches(batches, "ids"):
            for windows in replica.windows(
                *from_binary_column(batch["ids"], _id_type(len(replica.slots))),
                batch_size,
            ):
                optimiser.step(replica.gradients(windows), learning_rate)
                replica.bound_logits()
        weights = np.concatenate(
            [[1.0], *(value.ravel() for value in replica.parameters.values())]
        )
        return np.rint(weights * _FIXED_POINT).astype(np.int64) * optimiser.n_steps

    ends = np.cumsum([1, *(value.size for value in model.parameters.values())])
    (total_weight,), *weighted_sums = np.split(
        sum_over_partitions(encoded, train_partition, ends[-1]), ends[:-1]
    )
    if not total_weight:
        return model
    means = {
        name: (weighted_sum / total_weight).reshape(value.shape).astype(value.dtype)
        for (name, value), weighted_sum in zip(model.parameters.items(), weighted_sums)
    }
    return replace(model, parameters=means)


def score_encoded(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    """Apply a trained model to documents from `encode_documents`."""

    def score_partition(batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "ids"):
            ids, offsets = from_binary_column(batch["ids"], _id_type(len(model.slots)))
            with_counts = batch.drop_columns("ids").append_column(
                "n_subwords", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column(
                "score", pa.array(model.log_probabilities(ids, offsets) / math.log(10))
            )

    passthrough_schema = encoded.drop("ids").schema.toNullable().toDDL()
    return encoded.mapInArrow(
        score_partition, f"{passthrough_schema}, n_subwords long, score double"
    )
