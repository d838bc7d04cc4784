"""NumPy helpers for ragged arrays, stored as flat values with row start `offsets`."""

from collections.abc import Iterator

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)` of all rows."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`. Oversized rows get their own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in `sorted_keys`, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(len(lookup_keys), -1)
    indices = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of `data`, zero-padded at the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in `data`, deterministic across processes."""
    uint64_view = sliding_uint64_view(data)
    hashes = mix64(uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    if len(long_spans):
        counts = (sizes[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(1, counts)
        n_bytes = np.minimum(np.repeat(sizes[long_spans], counts) - offsets, 8)
        chunks = (
            uint64_view[np.repeat(starts[long_spans], counts) + offsets]
            & _LOW_BYTES[n_bytes]
        )
        chunks = mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_RATIO)
        hashes[long_spans] += np.add.reduceat(chunks, sizes_to_offsets(counts)[:-1])
    return mix64(hashes + sizes.astype(np.uint64) * GOLDEN_RATIO)
