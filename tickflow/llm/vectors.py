"""Helpers for embeddings stored as Spark columns or NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.llm.batches import get_offsets


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the largest dimension or `min_width`, if greater."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(get_offsets(vectors))
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of each row of `left` with the corresponding row of `right`."""
    return (left * right).sum(axis=-1)
