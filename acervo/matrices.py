"""Conversions between Arrow list columns and NumPy matrices for vector math inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SCORE_DECIMALS = 6
MAX_MATRIX_ELEMENTS = 1 << 19
PACKED_VECTOR = "struct<width: int, filled: binary, values: binary>"


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert list or packed vectors to matrix rows. Requires equal dimensions and no nulls."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not len(vectors):
        return np.zeros((0, 0), dtype)
    if pa.types.is_struct(vectors.type):
        return _unpack(vectors, dtype)
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(dtype)
        .reshape(len(vectors), -1)
    )


def to_vectors(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to a list column, inserting a null wherever `valid_mask` is false."""
    if valid_mask is None:
        valid_mask = np.ones(len(matrix), dtype=bool)
    offsets = pa.array(
        np.append(0, np.cumsum(valid_mask)) * matrix.shape[1], pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel()), mask=pa.array(~valid_mask)
    )


def pack(matrix: np.ndarray) -> pa.StructArray:
    """Encode each matrix row as a bitmap of non-zero positions plus the bytes of those values.

    Intended for passing vectors between tasks. Spark copies two binary fields instead of
    individual elements, and a hashed question shrinks from thousands of bytes to about 200.
    """
    nonzero_mask = matrix != 0
    bitmaps = np.packbits(nonzero_mask, axis=1)
    columns = {
        "width": pa.array(np.full(len(matrix), matrix.shape[1], np.int32)),
        "filled": _to_binary_array(bitmaps, np.full(len(matrix), bitmaps.shape[1])),
        "values": _to_binary_array(
            matrix[nonzero_mask], nonzero_mask.sum(axis=1) * matrix.itemsize
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def to_normalized_matrix(
    batch: pa.Table | pa.RecordBatch, vector_col: str = "vector"
) -> np.ndarray:
    """Convert a vector column to L2-normalized rows, whose dot products are cosine similarities."""
    return normalize_rows(to_matrix(batch[vector_col]))


def rows_per_matrix(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return how many vectors fit in `MAX_MATRIX_ELEMENTS` once unpacked (at least one)."""
    return max(1, MAX_MATRIX_ELEMENTS // max(1, to_matrix(vectors[:1]).size))


def iter_normalized_blocks(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Iterate over the vectors in consecutive, size-limited matrices of L2-normalized rows."""
    block_size = rows_per_matrix(vectors)
    return (
        normalize_rows(to_matrix(vectors[i : i + block_size]))
        for i in range(0, len(vectors), block_size)
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def sum_by_group(
    group_ids: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct group IDs, each group's row count, and the sum of its rows."""
    order = np.argsort(group_ids, kind="stable")
    starts = run_starts(group_ids[order])
    sums = np.add.reduceat(matrix[order], starts, axis=0)
    return group_ids[order][starts], np.diff(starts, append=len(group_ids)), sums


def _unpack(vectors: pa.StructArray, dtype: type) -> np.ndarray:
    dims, bitmaps, values = vectors.flatten()
    bitmap_matrix = _concat_bytes(bitmaps).reshape(len(vectors), -1)
    nonzero_mask = np.unpackbits(bitmap_matrix, axis=1, count=dims[0].as_py()).view(
        bool
    )
    matrix = np.zeros(nonzero_mask.shape, dtype)
    value_bytes = _concat_bytes(values)
    if len(value_bytes):
        matrix[nonzero_mask] = value_bytes.view(
            f"f{len(value_bytes) // np.count_nonzero(nonzero_mask)}"
        )
    return matrix


def _to_binary_array(values: np.ndarray, byte_lengths: np.ndarray) -> pa.Array:
    offsets = pa.array(np.append(0, np.cumsum(byte_lengths)), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(byte_lengths), [None, offsets, pa.py_buffer(values.tobytes())]
    )


def _concat_bytes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), np.uint8)
