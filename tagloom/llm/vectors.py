"""Helpers for Spark embedding columns and the NumPy matrices built from them on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_CELLS_PER_BATCH = 2**21


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and contains no null or non-finite values."""
    return F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Convert each component ``x`` to the integer ``floor(scale * x)`` for exact arithmetic."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def squared_norm(vector: Column | str) -> Column:
    """Return the sum of the squared components as a double."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def to_numpy_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy().astype(dtype)
    return values.reshape(len(vectors), len(values) // len(vectors))


def blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices that limit each batch to about ``_CELLS_PER_BATCH`` matrix cells."""
    batch_size = max(_CELLS_PER_BATCH // max(n_columns, 1), 1)
    return (
        slice(start, start + batch_size)
        for start in range(0, max(n_rows, 1), batch_size)
    )


def top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` largest values per row, breaking ties by lower column index."""
    k = min(k, scores.shape[1])
    kth_largest = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_largest
    is_tied = scores == kth_largest
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (is_tied & (is_tied.cumsum(axis=1) <= n_remaining))


def top_k_inner_products(
    left: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ``k`` largest inner products for each row of ``left``.

    Returns left indices, right indices and products. Ties are broken by the lower right index.
    """
    results = []
    for batch_slice in blocks(len(left), len(right)):
        products = left[batch_slice] @ right.T
        left_idx, right_idx = np.nonzero(top_k_mask(products, k))
        results.append(
            (left_idx + batch_slice.start, right_idx, products[left_idx, right_idx])
        )
    return tuple(map(np.concatenate, zip(*results)))
