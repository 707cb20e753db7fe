"""Encode text as subword ids with a pretrained tokenizer, caching each word's ids to avoid repeated tokenization."""

import os
from collections.abc import Callable
from itertools import chain
from operator import attrgetter, itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from brackish.llm.arrays import find_sorted, lengths_to_offsets, concat_ranges
from brackish.llm.words import Words, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
REMEMBERED_IDS = 2**23
WORDS_PER_CALL = 256

# A tokenizer is assumed to ignore whitespace if encoding this text whole and word by word gives the same ids.
_SPACING_PROBE = " A  b's,\tc.\r\n\n12 é ́ -\x0b-\x0c'll "
# If the model alone encodes these like the full tokenizer, lowercase ASCII words are assumed to need no preprocessing.
_PLAIN_PROBES = ["a", "plain", "abcdefghijklmnopqrstuvwxyz"]

Ragged = tuple[np.ndarray, np.ndarray]


class SubwordEncoder:
    """Encodes text columns as subword ids.

    If the tokenizer ignores whitespace, a text's ids are the concatenated ids of its words, so only uncached words are
    tokenized. The cache is keyed by 64-bit word hash and is cleared once it holds more than `REMEMBERED_IDS` ids.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_ids, _ = self._encode_whole([_SPACING_PROBE])
        self._by_word = np.array_equal(
            probe_ids, self._encode_whole(_SPACING_PROBE.split())[0]
        )
        self._keeps_plain = np.array_equal(
            self._encode_plain(_PLAIN_PROBES)[0], self._encode_whole(_PLAIN_PROBES)[0]
        )
        self._forget()

    def encode(self, texts: pa.Array, words: Words | None = None) -> Ragged:
        """Return flattened token ids and per-text offsets, without special tokens.

        Null texts are treated as empty. Pass `words` if the texts have already been split.
        """
        if not self._by_word:
            return self._encode_whole(texts.fill_null("").to_pylist())
        if len(self._ids) > REMEMBERED_IDS:
            self._forget()
        words = words or split_words(texts)
        uncached = np.flatnonzero(~find_sorted(self._hashes, words.hashes)[0])
        is_plain = pc.match_substring_regex(
            words.vocabulary.take(uncached), "^[a-z]+$"
        ).to_numpy(zero_copy_only=False)
        is_plain = is_plain & self._keeps_plain
        for indices, encode in (
            (uncached[is_plain], self._encode_plain),
            (uncached[~is_plain], self._encode_words),
        ):
            self._learn(words.hashes[indices], words.vocabulary.take(indices), encode)
        entries = self._entries[np.searchsorted(self._hashes, words.hashes)]
        starts = self._offsets[entries]
        ends = self._offsets[entries + 1]
        lengths = (ends - starts)[words.codes]
        return (
            self._ids[concat_ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _forget(self) -> None:
        self._hashes, self._entries = np.empty(0, np.int64), np.empty(0, np.int32)
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int32)

    def _learn(
        self, hashes: np.ndarray, words: pa.Array, encode: Callable[[list[str]], Ragged]
    ) -> None:
        if not len(words):
            return
        words = words.to_numpy(zero_copy_only=False).tolist()
        encoded_chunks = [
            encode(words[i : i + WORDS_PER_CALL])
            for i in range(0, len(words), WORDS_PER_CALL)
        ]
        ids, lengths = map(np.concatenate, zip(*encoded_chunks))
        positions = np.searchsorted(self._hashes, hashes)
        self._entries = np.insert(
            self._entries, positions, len(self._hashes) + np.arange(len(hashes))
        )
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.cumsum(lengths, dtype=np.int32)]
        )
        self._ids = np.concatenate([self._ids, ids])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and the token count of each word."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        return np.array(encoding.ids, np.uint32), np.diff(
            np.searchsorted(token_starts, word_starts)
        )

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_words`, but calls the tokenizer's model directly, which takes half the time."""
        tokens = list(map(self._tokenizer.model.tokenize, words))
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.uint32)
        return ids, np.fromiter(map(len, tokens), np.int64)

    def _encode_whole(self, texts: list[str]) -> Ragged:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            np.array([len(row) for row in ids])
        )


def load_tokenizer_definition(path: str | None = None) -> str:
    """Read a `tokenizers` JSON file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def vocabulary_size(definition: str) -> int:
    """Return the tokenizer's largest token id plus one."""
    return max(Tokenizer.from_str(definition).get_vocab().values()) + 1


def broadcast_encoder(spark: SparkSession, definition: str) -> Callable[..., Ragged]:
    """Wrap `SubwordEncoder.encode` for executors. Each worker caches its encoder in the broadcast across tasks."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array, words: Words | None = None) -> Ragged:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = SubwordEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"].encode(texts, words)

    return encode
