"""Sliding-window SimHash (Charikar, 2002) and Hamming distance search (Norouzi, 2012)."""

import numpy as np

from acervo.llm.arrays import bounded_slices, sizes_to_offsets, concat_ranges

MAX_WINDOW = 255
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 20


class WindowHashes:
    """Computes the 64-bit SimHash of any window of consecutive features in constant time."""

    def __init__(self, features: np.ndarray):
        # Each uint64 packs eight one-byte counters. Carries cancel when two prefix sums are
        # subtracted, as long as no single count in a window exceeds 255.
        packed_counters = (
            np.unpackbits(features.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        )
        self._totals = np.zeros((len(features) + 1, 8), np.uint64)
        np.cumsum(packed_counters, axis=0, out=self._totals[1:])

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint (bitwise majority) of every window of `size` features."""
        if not 1 <= size <= MAX_WINDOW:
            raise ValueError(f"a window has from 1 to {MAX_WINDOW} features")
        bit_counts = (self._totals[size:] - self._totals[:-size]).view(np.uint8)
        return np.packbits(bit_counts > size // 2).view(np.uint64)


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance `radius` of a query.

    A match differs by at most `radius // 4` bits in at least one of its four blocks. Fingerprints
    are therefore indexed under all such variants of each block, so a query needs four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            variants = (block[:, None] ^ flip_masks.astype(np.uint16)).ravel()
            postings = (np.argsort(variants, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            sizes = np.bincount(variants, minlength=_BLOCK_VALUES)
            self._tables.append(
                (sizes > 0, sizes_to_offsets(sizes).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return distinct matches as a two-row array of query indices and fingerprint indices."""
        matches = [np.zeros((2, 0), np.int64)]
        for block, (is_occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hit_indices = np.flatnonzero(is_occupied.take(block))
            starts = offsets[block[hit_indices]]
            sizes = offsets[1:][block[hit_indices]] - starts
            for batch in bounded_slices(sizes, _CANDIDATE_BATCH_SIZE):
                query_indices = np.repeat(hit_indices[batch], sizes[batch])
                candidates = postings[concat_ranges(starts[batch], sizes[batch])]
                distance = np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[candidates]
                )
                matches.append(
                    np.stack([query_indices, candidates])[:, distance <= self._radius]
                )
        return np.unique(np.hstack(matches), axis=1)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
