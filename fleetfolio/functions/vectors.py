"""Vector helpers, including conversion between Arrow arrays and numpy matrices inside a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_nonzero(vector: Column | str) -> Column:
    """Check that a vector is finite, nonzero and free of nulls, so that cosine similarity is defined."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # array_contains returns null instead of false when the value is absent and the array contains a null.
    has_no_nulls = F.array_contains(vector, float("inf")).isNotNull()
    return (max_abs > 0) & (max_abs < float("inf")) & has_no_nulls


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length, non-null vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return values.reshape(len(vectors), len(vectors[0]) if len(vectors) else 0)


def from_matrix(matrix: np.ndarray, null_mask: pa.Array | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, with nulls where ``null_mask`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()), mask=null_mask)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distance from each point (coordinates on the last axis) to each centroid."""
    squared_norms = np.einsum("...i,...i->...", points, points)[..., None]
    return np.maximum(
        squared_norms
        - 2 * points @ centroids.T
        + np.einsum("ij,ij->i", centroids, centroids),
        0,
    )
