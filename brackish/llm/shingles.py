"""Represent word shingle sets as sparse rows of hashes, and compute their intersection sizes as a matrix product."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from brackish.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    splitmix64,
)
from brackish.llm.words import split_lowered

# If a column contributes to more than this fraction of the product, a dense panel is cheaper than enumerating pairs.
DENSITY_THRESHOLD = 1 / 256
PANEL_COLUMNS = 1024
PAIRS_PER_STEP = 2**20


class ShingleSets(NamedTuple):
    """`shingles[offsets[i] : offsets[i + 1]]` are the distinct 64-bit shingle hashes of text i."""

    shingles: np.ndarray
    offsets: np.ndarray

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        return splitmix64(row_sums(self.shingles, self.offsets))

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the set key and shingle hash of each incidence matrix entry, deduplicating identical sets."""
        keys, first_indices = np.unique(self.keys(), return_index=True)
        sizes = np.diff(self.offsets)[first_indices]
        return (
            np.repeat(keys, sizes),
            self.shingles[concat_ranges(self.offsets[first_indices], sizes)],
        )


def shingle_sets(texts: pa.Array, n_words: int) -> ShingleSets:
    """Hash each text's shingles of `n_words` words. Shorter texts yield one shingle, or none if they have no words."""
    words = split_lowered(texts)
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(lengths + n_words - 1)
    padded = np.zeros(starts[-1] + n_words, np.int64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes[words.codes]
    window_hashes = np.zeros(starts[-1], np.int64)
    for position, multiplier in enumerate(splitmix64(np.arange(n_words)) | 1):
        window_hashes += padded[position : position + len(window_hashes)] * multiplier

    sizes = np.where(lengths > 0, np.maximum(lengths - n_words + 1, 1), 0)
    shingles = splitmix64(window_hashes[concat_ranges(starts[:-1], sizes)])
    offsets = lengths_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_indices = run_offsets(shingles, lengths_to_row_indices(sizes))[:-1]
    return ShingleSets(
        shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


class SparseRows(NamedTuple):
    """An incidence matrix in CSR layout, where each column represents `weights` shingles that always co-occur."""

    columns: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the shingles shared by each row in `left` and each row in `right`.

        The product is accumulated column by column, using dense panels for high-frequency columns and pair
        enumeration for the rest.
        """
        _, first_indices, columns = np.unique(
            self.columns, return_index=True, return_inverse=True
        )
        weights = self.weights[first_indices]
        product = np.zeros((len(left), len(right)))
        left_csc, right_csc = (
            self._by_column(rows, columns, len(first_indices)) for rows in (left, right)
        )
        n_pairs = left_csc.heights * right_csc.heights

        dense_columns = np.flatnonzero(n_pairs > DENSITY_THRESHOLD * product.size)
        for start in range(0, len(dense_columns), PANEL_COLUMNS):
            panel = dense_columns[start : start + PANEL_COLUMNS]
            product += (left_csc.dense(panel) * weights[panel]) @ right_csc.dense(
                panel
            ).T

        sparse_columns = np.flatnonzero(
            (n_pairs > 0) & (n_pairs <= DENSITY_THRESHOLD * product.size)
        )
        for chunk in np.split(
            sparse_columns,
            run_offsets(np.cumsum(n_pairs[sparse_columns]) // PAIRS_PER_STEP)[1:-1],
        ):
            entry_columns = np.repeat(chunk, left_csc.heights[chunk])
            repeats = right_csc.heights[entry_columns]
            flat_indices = np.repeat(left_csc.rows_in(chunk), repeats) * len(
                right
            ) + right_csc.rows_in(entry_columns)
            sums = np.bincount(
                flat_indices, np.repeat(weights[entry_columns], repeats), product.size
            )
            product += sums.reshape(product.shape)
        return product.astype(np.int64)

    def _by_column(
        self, rows: np.ndarray, columns: np.ndarray, n_columns: int
    ) -> "_SparseColumns":
        sizes = np.diff(self.offsets)[rows]
        entry_columns = columns[concat_ranges(self.offsets[rows], sizes)]
        counts = np.bincount(entry_columns, minlength=n_columns)
        return _SparseColumns(
            len(rows),
            lengths_to_row_indices(sizes)[np.argsort(entry_columns)],
            lengths_to_offsets(counts),
            counts,
        )


class _SparseColumns(NamedTuple):
    n_rows: int
    rows: np.ndarray
    offsets: np.ndarray
    heights: np.ndarray

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.offsets[columns], self.heights[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((self.n_rows, len(columns)))
        panel[self.rows_in(columns), lengths_to_row_indices(self.heights[columns])] = 1
        return panel
