"""Vector operations and conversions for Spark columns, Arrow batches and NumPy matrices."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# These helpers run in Spark tasks. Pickle them by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_valid_embedding(embedding: Column, size: int) -> Column:
    """Check whether an embedding has `size` finite, non-null elements that aren't all zero."""
    l1_norm = F.aggregate(embedding, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return (F.size(embedding) == size) & l1_norm.between(
        sys.float_info.min, sys.float_info.max
    )


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance between two arrays."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a - b),
        F.lit(0.0),
        lambda acc, diff: acc + diff * diff,
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array with the same element type."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def word_occurrences(
    token_lists: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and vocabulary indices of all in-vocabulary tokens."""
    vocab_indices = (
        pc.index_in(token_lists.flatten(), vocabulary).fill_null(-1).to_numpy()
    )
    row_indices = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
    )
    return row_indices[vocab_indices >= 0], vocab_indices[vocab_indices >= 0]


def sparse_product(
    row_indices: np.ndarray, col_indices: np.ndarray, dense: np.ndarray, num_rows: int
) -> np.ndarray:
    """Multiply a sparse matrix with `num_rows` rows and ones at `(row_indices, col_indices)` by `dense`."""
    col_indices = col_indices.astype(np.intp)
    sums = [
        np.bincount(row_indices, weights[col_indices], num_rows)
        for weights in np.ascontiguousarray(dense.T)
    ]
    return np.array(sums, dtype=np.float64).T
