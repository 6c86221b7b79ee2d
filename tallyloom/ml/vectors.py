"""Matrix operations on array columns, vectorized over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MatrixFunction = Callable[[np.ndarray], np.ndarray]


def map_vectors(
    vectors: Column | str, transform: MatrixFunction, element_type: str = "double"
) -> Column:
    """Apply a matrix-to-matrix function to a column of equal-length, non-null arrays."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            result = transform(as_matrix(batch))
            offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
            yield pa.ListArray.from_arrays(offsets, result.ravel())

    return arrow_udf(transform_batches, f"array<{element_type}>")(vectors)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length, non-null arrays to a matrix, one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows with one matrix multiplication."""
    distances = points @ other_points.T
    distances *= -2
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    distances += np.einsum("ij,ij->i", other_points, other_points)
    return distances


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(margins / 2)) / 2
