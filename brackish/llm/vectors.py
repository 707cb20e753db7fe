"""Embedding validation and double-precision cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_embedding(embedding_col: str = "embedding") -> Column:
    """Return false for null, empty or all-zero vectors, and for those with a null, NaN or infinite component."""
    all_finite = F.forall(embedding_col, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(embedding_col, lambda value: value != 0), F.lit(False)
    )


def as_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, scaling each by a power of two so squaring cannot overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length."""
    return matrix / norms(matrix)[:, None]


def paired_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity. Unlike a matrix product, this gives bit-identical results for equal pairs."""
    return (left * right).sum(axis=1) / (norms(left) * norms(right))
