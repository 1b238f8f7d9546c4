"""Helpers for slicing Arrow batches and converting them to and from NumPy within tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Lazily yield string or binary values as bytes to avoid copying the whole batch. Nulls become empty bytes."""
    for text in texts.cast(pa.large_binary()):
        yield text.as_py() or b""


def slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split `texts` into contiguous slices of at most `max_bytes`, not counting each slice's first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    _, start_indices, counts = np.unique(
        end_offsets // max_bytes, return_index=True, return_counts=True
    )
    return map(texts.slice, start_indices, counts)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert an array column to a matrix, truncating or zero-padding rows to `width` (default: the longest row)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    n_columns = max(width or 0, lengths.max(initial=0))
    matrix = np.zeros((len(vectors), n_columns), values.dtype)
    matrix[np.arange(n_columns) < lengths[:, None]] = values
    return matrix[:, :width]


def to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
