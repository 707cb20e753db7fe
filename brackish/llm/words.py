"""Word tokenization on ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


class Words(NamedTuple):
    """Dictionary-encoded texts: `codes[offsets[i] : offsets[i + 1]]` are the `vocabulary` indices of text i's words.

    The vocabulary is sorted by its 64-bit `hashes` for fast lookups in other sorted hash arrays.
    """

    vocabulary: pa.Array
    hashes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize a text column into words. Null texts are treated as empty."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    vocab_bytes = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    ).view(np.int64)
    order = np.argsort(hashes)
    ranks = np.empty(len(hashes), np.intp)
    ranks[order] = np.arange(len(order))
    codes = ranks.take(np.delete(codes, empty_indices))
    offsets = offsets - np.searchsorted(empty_indices, offsets)
    return Words(encoded.dictionary.take(order), hashes[order], codes, offsets)


def split_lowered(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, then tokenize with `split_words`."""
    return split_words(pc.ascii_lower(texts))
