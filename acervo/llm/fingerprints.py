"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021).

A k-mer (k consecutive bytes) is an anchor if its smallest s-mer is at its start or end. Selection
depends only on the k-mer, so a passage has the same anchors in every text, and consecutive anchors
are at most k - s bytes apart.
"""

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions.columns import ColumnOrName
from acervo.llm.arrays import (
    GOLDEN_RATIO,
    hash_spans,
    sliding_uint64_view,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
)
from acervo.llm.corpus import (
    get_bytes_and_offsets,
    map_text_batches,
    text_slices,
    select_text_columns,
    to_binary,
    to_valid_utf8,
)
from acervo.matrices import run_starts

_HASH_BITS = 40
# Each anchor is stored as a delta-encoded position plus its hash: eight Base64 characters.
_ANCHOR_BYTES = 6
# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"


@dataclass(frozen=True)
class Anchors:
    """Anchor hashes and end positions for a batch of texts; text `i` has `counts[i]` anchors."""

    hashes: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @staticmethod
    def parse(fingerprints: pa.Array) -> "Anchors":
        data, offsets = get_bytes_and_offsets(fingerprints)
        raw = np.frombuffer(base64.b64decode(data), np.uint8)
        packed = sliding_uint64_view(raw)[:-1:_ANCHOR_BYTES].view(np.int64) & (
            (1 << 8 * _ANCHOR_BYTES) - 1
        )
        counts = np.diff(offsets) // 8
        cumulative_deltas = sizes_to_offsets(packed & 255)
        ends = cumulative_deltas[1:] - np.repeat(
            cumulative_deltas[offsets[:-1] // 8], counts
        )
        return Anchors(packed >> 8, ends, counts)

    def fingerprints(self) -> pa.Array:
        deltas = np.where(
            concat_ranges(0, self.counts) == 0, self.ends, np.diff(self.ends, prepend=0)
        )
        packed = (self.hashes << 8 | deltas).astype("<i8").view(np.uint8).reshape(-1, 8)
        encoded = base64.b64encode(packed[:, :_ANCHOR_BYTES].tobytes())
        return to_binary(encoded, 8 * self.counts).view(pa.string())

    def likeness(self, other: "Anchors") -> np.ndarray:
        """Return, for each row, the fraction of anchors from both sides that align by position.

        The n-th occurrence of an anchor is paired with its n-th occurrence in `other`. A pair counts
        if its positions are equal or if another pair has the same shift, as in a moved passage.
        """
        (keys, ends), (other_keys, other_ends) = self._sorted(), other._sorted()
        occurrence = concat_ranges(0, np.diff(run_starts(keys), append=len(keys)))
        other_idx = np.minimum(
            np.searchsorted(other_keys, keys) + occurrence, len(other_keys)
        )
        is_paired = np.append(other_keys, -1)[other_idx] == keys
        shift = (other_ends[other_idx[is_paired]] - ends[is_paired]) & 0xFFFFFFFF
        diagonals, n_pairs = np.unique(
            keys[is_paired] >> _HASH_BITS << 32 | shift, return_counts=True
        )
        n_aligned = n_pairs * ((n_pairs > 1) | (diagonals & 0xFFFFFFFF == 0))
        n_matched = np.bincount(diagonals >> 32, n_aligned, len(self.counts))
        total = self.counts + other.counts
        return np.where(total > 0, 2 * n_matched / np.maximum(total, 1), 1.0)

    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        keys = sizes_to_row_indices(self.counts) << _HASH_BITS | self.hashes
        order = np.argsort(keys, kind="stable")
        return keys[order], self.ends[order]


@dataclass(frozen=True)
class Syncmers:
    """Anchor selection parameters: about one anchor per `(k - s + 1) / 2` bytes, more in repetitive text."""

    k: int = 40
    s: int = 8

    def __post_init__(self):
        if not (1 <= self.s <= 8 and 1 <= self.k - self.s <= 255):
            raise ValueError("s must be from 1 to 8, and k from 1 to 255 more")

    def anchors(self, texts: pa.Array) -> Anchors:
        """Extract anchors, padding each text at both ends so that even a single byte yields one."""
        padding = _PADDING * (self.k - 1)
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(padding, texts.cast(pa.binary()), b"")
        )
        data = np.append(data, np.frombuffer(padding, np.uint8))
        n, span = offsets[-1], self.k - self.s
        # Invert twice so that an s-mer containing only padding sorts last.
        s_mers = ~sliding_uint64_view(data)[: n + span] << np.uint64(64 - 8 * self.s)
        sort_keys = ~(s_mers * GOLDEN_RATIO >> np.uint64(32)).astype(np.uint32)
        is_anchor = _sliding_minimum(sort_keys, span + 1) == np.minimum(
            sort_keys[:n], sort_keys[span:]
        )
        is_anchor &= np.repeat(np.diff(offsets) >= self.k, np.diff(offsets))
        starts = np.flatnonzero(is_anchor)
        counts = np.diff(np.searchsorted(starts, offsets))
        hashes = hash_spans(data, starts, np.full(len(starts), self.k))
        hashes >>= np.uint64(64 - _HASH_BITS)
        return Anchors(
            hashes.view(np.int64), starts - np.repeat(offsets[:-1], counts) + 1, counts
        )


def fingerprint(text: ColumnOrName, syncmers: Syncmers = Syncmers()) -> Column:
    """Encode all of a text's anchors and their positions as a string. Null or empty text returns ""."""

    @F.arrow_udf("string")
    def syncmer_fingerprint(texts: pa.Array) -> pa.Array:
        chunks = [
            syncmers.anchors(texts[row_slice]).fingerprints()
            for row_slice in text_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return syncmer_fingerprint(to_valid_utf8(text))


def likeness(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the fraction of content that two texts share (0 to 1) from their fingerprints.

    The score is symmetric and is 1 for identical texts. Null is treated as an empty text's fingerprint.
    """

    @F.arrow_udf("double")
    def syncmer_likeness(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        chunks = [
            Anchors.parse(left_batch[row_slice]).likeness(
                Anchors.parse(right_batch[row_slice])
            )
            for row_slice in text_slices(left_batch)
        ]
        return pa.chunked_array(chunks, pa.float64()).combine_chunks()

    return syncmer_likeness(F.nvl(left, F.lit("")), F.nvl(right, F.lit("")))


def list_anchors(documents: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Return `doc_id, anchor, start, end` (byte offsets). Join on `anchor` to find shared passages.

    Null or empty texts produce no rows. Duplicate input rows produce duplicate anchors.
    """

    def extract_anchors(batch: pa.RecordBatch) -> dict:
        anchors = syncmers.anchors(batch["text"])
        text_idx = sizes_to_row_indices(anchors.counts)
        return {
            "doc_id": batch["doc_id"].take(text_idx),
            "anchor": anchors.hashes,
            "start": np.maximum(anchors.ends - syncmers.k, 0),
            "end": np.minimum(
                anchors.ends, np.asarray(pc.binary_length(batch["text"]))[text_idx]
            ),
        }

    return map_text_batches(
        select_text_columns(documents),
        extract_anchors,
        "doc_id long, anchor long, start long, end long",
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
