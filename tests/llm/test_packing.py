"""Check tokenization and sequence packing against the reference tokenizer and brute force. All texts are synthetic."""

import itertools
import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, pre_tokenizers

from brackish.llm import queries, subwords
from brackish.llm.bins import best_fit, improve_by_swaps
from brackish.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_sequences,
    pack_pieces,
)
from brackish.llm.subwords import SubwordEncoder, load_tokenizer_definition
from tests.llm.support import document, sample_rows, table
from tests.support import assert_same_rows, make_df

TOKENIZER = Tokenizer.from_str(load_tokenizer_definition())
ENCODER = SubwordEncoder(load_tokenizer_definition())
TEXTS = strategies.lists(
    strategies.sampled_from(
        [" ", "\n", "\x1c", "\u00a0", "'s", "abz", "\u0301", "İ", "Σ", "<|endoftext|>"]
    )
    | strategies.text(max_size=4)
).map("".join)


def split_ids(encoder: SubwordEncoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, chunk in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    piece_index * capacity,
                    len(chunk),
                    chunk.tobytes(),
                )
            )
    return pieces


def assert_contiguous_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


@given(strategies.lists(TEXTS | strategies.none(), min_size=1))
@settings(deadline=None, database=None)
def test_cached_word_encoding_matches_full_text_tokenization(texts):
    assert split_ids(ENCODER, texts) == [
        TOKENIZER.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_encoder_handles_cache_eviction_and_whitespace_preserving_tokenizers(
    monkeypatch,
):
    monkeypatch.setattr(subwords, "REMEMBERED_IDS", 2)
    byte_level_tokenizer = Tokenizer.from_str(load_tokenizer_definition())
    byte_level_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    for tokenizer in (TOKENIZER, byte_level_tokenizer):
        encoder = SubwordEncoder(tokenizer.to_str())
        for text in ("one two three", "two  four", ""):
            assert split_ids(encoder, [text]) == [
                tokenizer.encode(text, add_special_tokens=False).ids
            ]


def test_swaps_reduce_best_fit_bin_count():
    lengths = [51, 27, 26] * 6 + [23] * 12
    assert len(best_fit(lengths, 100)) == 11
    assert len(improve_by_swaps(best_fit(lengths, 100), 100)) == 9


@pytest.mark.parametrize("seed", range(20))
def test_swap_search_stops_only_at_local_optimum_or_lower_bound(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(20, rng.choice([45, 70])) for _ in range(60)]
    initial_bins = best_fit(lengths, 100)
    bins = improve_by_swaps(initial_bins, 100)
    assert (
        sorted(itertools.chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 100
    )
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )
    swap_improves = (
        sum(incoming) > sum(outgoing)
        and sum(source_bin) < sum(target_bin) + sum(incoming) - sum(outgoing) <= 100
        for target_bin, source_bin in itertools.permutations(bins, 2)
        for n_outgoing, n_incoming in ((0, 1), (1, 1), (1, 2), (2, 1))
        for outgoing in itertools.combinations(target_bin, n_outgoing)
        for incoming in itertools.combinations(source_bin, n_incoming)
    )
    assert len(bins) == math.ceil(sum(lengths) / 100) or not any(swap_improves)


def test_edge_case_documents_round_trip_across_multiple_pools(spark):
    texts = [
        None,
        "",
        " ",
        "a " * 31,
        "a " * 32,
        "Long, long é " * 2000,
        *(f"word {'x ' * n}" for n in range(40)),
    ]
    rows = (
        [document(*row) for row in enumerate(texts)]
        + [document(None, "no id")]
        + [document(99, "again")] * 50
    )
    packed = pack_pieces(
        tokenize_into_pieces(table(spark, rows, "documents"), 32), 32, pool_pieces=100
    )
    assert_same_rows(packed.drop("sequence_id", "offset"), expected_pieces(rows, 32))
    sequences = assert_contiguous_sequences(packed.collect(), 32)
    expected = [
        (sequence_id, b"".join(row.ids for row in pieces))
        for sequence_id, pieces in sequences.items()
    ]
    assert_same_rows(assemble_sequences(packed).select("sequence_id", "ids"), expected)


def test_packing_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces = make_df(
        spark, [(3, "kept", "replaced")], "length long, pool string, offset string"
    )
    assert_same_rows(pack_pieces(pieces, 3), [(3, "kept", 0, 0)])
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces, 2)


def test_empty_corpus_returns_no_sequences(spark):
    assert pack_sequences(table(spark, [], "documents")).isEmpty()


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, sample_dir):
    packed = queries.packed_documents(spark, sample_dir).collect()
    expected = expected_pieces(sample_rows(sample_dir, "documents"), 2048)
    assert_same_rows(
        [row[:5] for row in packed],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        len(assert_contiguous_sequences(packed, 2048))
        <= math.ceil(sum(row.length for row in packed) / 2048) + 1
    )
