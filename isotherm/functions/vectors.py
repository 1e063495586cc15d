"""Vector operations on array columns, for use inside Arrow functions."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length numeric arrays to a matrix with one row per array."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def pairwise_distances(origins: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per origin and one column per point."""
    return np.sqrt(
        sum(np.subtract.outer(x, y) ** 2 for x, y in zip(origins.T, points.T))
    )
