"""Helpers for converting vector columns between Arrow and NumPy within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunk_slices(length: int, chunk_size: int = 1024) -> Iterator[slice]:
    """Yield consecutive slices covering `length` rows, to keep memory usage bounded."""
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


def to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert lists or packed vectors to matrix rows. Raises unless all have the same length (`width`, if given)."""
    vectors = to_contiguous(column)
    is_packed = vectors.type in (pa.binary(), pa.large_binary())
    lengths = (
        pc.divide(pc.binary_length(vectors), 4)
        if is_packed
        else vectors.value_lengths()
    )
    lengths = lengths.fill_null(0).to_numpy()
    width = width or int(lengths.max(initial=1))
    if (lengths != width).any():
        raise ValueError(
            f"expected vectors of {width} numbers, found widths {np.unique(lengths).tolist()}"
        )
    if not is_packed:
        return (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(vectors), width)
        )
    return from_bytes(vectors, 4 * width).view(np.float32)


def from_bytes(values: pa.Array, size: int) -> np.ndarray:
    """Convert binary values of `size` bytes each to a uint8 matrix with one row per value."""
    fixed = values.cast(pa.binary(size))
    return np.frombuffer(
        fixed.buffers()[1] or b"", np.uint8, len(fixed) * size, fixed.offset * size
    ).reshape(-1, size)


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(binary_type, len(matrix), [None, data]).cast(
        pa.binary()
    )


def to_lists(matrix: np.ndarray, valid_mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert each matrix row to a list, or to null where `valid_mask` is false."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    null_mask = None if valid_mask is None else pa.array(~valid_mask)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)


def true_column_indices(mask: np.ndarray) -> pa.ListArray:
    """Return the column indices of the true values in each row of a boolean matrix."""
    offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1].astype(np.int32))


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning the row index and value of every element."""
    lists = to_contiguous(column)
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def factorize_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode values as integer codes, numbering distinct values from 0 in order of first appearance."""
    return (
        to_contiguous(column)
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode matrix rows as integer codes, numbering distinct rows from 0 in order of first appearance."""
    rows = np.ascontiguousarray(matrix).view(f"V{matrix.shape[1] * matrix.itemsize}")[
        :, 0
    ]
    # Group equal rows with argsort to avoid the copy of the matrix that a hash table would hold.
    order = np.argsort(rows)
    is_group_start = np.zeros(len(rows), bool)
    for chunk in chunk_slices(len(rows) - 1):
        is_group_start[1:][chunk] = rows[order[1:][chunk]] != rows[order[:-1][chunk]]
    codes = np.empty(len(rows), np.int64)
    codes[order] = is_group_start.cumsum()
    return factorize_values(pa.array(codes))


def positions_by_value(column: pa.Array | pa.ChunkedArray) -> dict:
    """Map each distinct value to the positions where it occurs, in ascending order."""
    encoded = to_contiguous(column).dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    positions = np.split(np.argsort(codes, kind="stable"), np.bincount(codes).cumsum())
    return dict(zip(encoded.dictionary.to_pylist(), positions))


def index_within_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values. The input must be sorted."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. All-zero rows are left unchanged."""
    rows = matrix.astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    rows /= np.where(norms > 0, norms, 1)[:, None]
    return rows


def sum_rows_by_label(
    matrix: np.ndarray, labels: np.ndarray, n_labels: int
) -> np.ndarray:
    """Sum the matrix rows grouped by label, in double precision."""
    return np.column_stack(
        [np.bincount(labels, column, n_labels) for column in matrix.T]
    )
