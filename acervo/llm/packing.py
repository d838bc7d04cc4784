"""Best-fit bin packing of documents into training sequences, in bulk-synchronous steps.

Document pieces and gaps (the free space in each sequence) are range-sorted by descending size and
paired by bracket matching: gaps open and pieces close. This gives each piece the smallest gap that
fits and is not taken by a longer piece. Each task matches its own range of gaps using only the
bracket depths, one number per size. Ties in size are broken by rank. After each step, the gaps
shrink by the lengths assigned to them and are sorted again.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.functions.columns import lookup_number
from acervo.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
)
from acervo.llm.corpus import (
    Batches,
    map_text_batches,
    stage_with_shuffle_cleanup,
    select_text_columns,
    to_binary,
)
from acervo.llm.tokenizer import Tokenizer

SEQUENCE_TOKENS = 4096
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = "rank long, sequence_id long, offset long, gap long"
# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id, piece, start, length, ids`, with `ids` encoded as little-endian uint32.
    A null or empty text produces one piece containing `end_id`. Every input row is encoded,
    including duplicates and rows with a null `doc_id`.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids, counts = tokenizer.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4", copy=False)
        n_pieces = counts // capacity + 1
        doc_idx = sizes_to_row_indices(n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        length = np.minimum(counts[doc_idx] + 1 - piece_idx * capacity, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": length,
            "ids": to_binary(ids, 4 * length),
        }

    return map_text_batches(
        select_text_columns(documents),
        tokenize_batch,
        _PIECES_SCHEMA,
        uses=tokenizer.digest,
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `pieces` (`doc_id, piece, length`, ...).

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    ordered by `doc_id` and `piece`, so the layout does not depend on the partitioning. All columns
    are preserved and shuffled once; existing `sequence_id` and `offset` columns are replaced.
    Raises `ValueError` if a length is null or outside 1 to `capacity`.
    """
    payload = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("carried")
    )
    staged = stage_with_shuffle_cleanup(
        payload.withColumn("key", F.monotonically_increasing_id()), "pieces"
    ).rows
    size = F.col("carried.length").alias("size")
    ranked = _RangeSorted.of(
        staged.select(size, "carried.doc_id", "carried.piece", "key"), capacity
    )
    placements = ranked.rows.join(
        _plan_placements(pieces.sparkSession, ranked.counts), "rank"
    )
    placements = placements.select("key", "sequence_id", "offset")
    return staged.join(placements, "key").select("carried.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one `sequence_id, length, ids, doc_ids, offsets` row per sequence."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


@dataclass(frozen=True)
class Sweep:
    """Global state for one packing step: size histograms of `gaps` and pending (`waiting`) pieces.

    A gap has one slot for each time the longest pending piece fits in it, with a minimum of one.
    """

    gaps: np.ndarray
    waiting: np.ndarray

    @staticmethod
    def opening_enough(gaps: np.ndarray, pending: np.ndarray) -> "Sweep":
        """Build a sweep with as many new sequences as the longer pending pieces provably need.

        Pieces of at least a given size fit only gaps of at least that size, which bounds both
        their total length and their count. Pieces under half the longest length open no sequences
        yet, as they are better used to fill gaps.
        """
        capacity = len(gaps) - 1
        size = np.arange(1, capacity + 1)
        long_pieces = pending * (
            np.arange(capacity + 1) >= np.flatnonzero(pending)[-1] // 2
        )
        excess_tokens = _reverse_cumsum((long_pieces - gaps)[1:] * size)
        large_gaps = _reverse_cumsum(gaps)
        excess_pieces = _reverse_cumsum(long_pieces)[1:] - [
            large_gaps[n::n].sum() for n in size
        ]
        lower_bounds = -np.minimum(
            -excess_tokens // capacity, -excess_pieces // (capacity // size)
        )
        return Sweep(np.append(gaps[:-1], max(lower_bounds.max(), 0)), pending)

    @cached_property
    def slots_per_gap(self) -> np.ndarray:
        return np.maximum(
            np.arange(len(self.gaps)) // np.flatnonzero(self.waiting)[-1], 1
        )

    @cached_property
    def depth(self) -> np.ndarray:
        """Bracket depth per size: the number of slots minus pieces of that size or larger."""
        return _reverse_cumsum(self.gaps * self.slots_per_gap - self.waiting)

    def still_waiting(self) -> np.ndarray:
        """Count the pieces of each size left without a slot after this step."""
        unmatched = np.maximum.accumulate(np.maximum(-self.depth[::-1], 0))
        return np.diff(unmatched, prepend=0)[::-1]

    def successors(self, size: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and rank of the piece matched to each slot in the given gaps.

        `ranks` are relative to gaps of this `size`, and the returned ranks to pieces of the same
        length. An unused slot gets length 0.
        """
        n_slots = self.slots_per_gap[size]
        peak_depth = self.depth[size] + self.waiting[size]
        slot_depth = (
            peak_depth - ranks[:, None] * n_slots - np.arange(n_slots)
        ).ravel()
        min_depth = np.minimum.accumulate(self.depth[size:0:-1])
        length = size - np.searchsorted(-min_depth, -slot_depth, "right")
        return length, self.depth[length] + self.waiting[length] - slot_depth


@dataclass(frozen=True)
class _RangeSorted:
    """Rows with a global `rank` by descending `size`, and the row count for each size."""

    rows: DataFrame
    counts: np.ndarray

    @staticmethod
    def of(df: DataFrame, capacity: int) -> "_RangeSorted":
        """Rank rows by size. Other columns break ties, spreading a skewed size across partitions."""
        sort_keys = [F.desc("size"), *df.drop("size").columns]
        sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        indexed_df = stage_with_shuffle_cleanup(
            sorted_df.withColumn("place", F.monotonically_increasing_id()), "sorted"
        ).rows
        partition_id = F.shiftright("place", _ROW_INDEX_BITS).cast("int")
        size = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
        partition_counts = indexed_df.groupBy(partition_id, size).count().collect()
        partition_ids, sizes, n_rows = (
            np.array(partition_counts, np.int64).reshape(-1, 3).T
        )
        if not sizes.all():
            raise ValueError(f"every length must be between 1 and {capacity}")
        offsets = sizes_to_offsets(np.bincount(partition_ids, n_rows).astype(np.int64))
        rank = lookup_number(offsets.tolist(), partition_id) + F.col("place") % (
            1 << _ROW_INDEX_BITS
        )
        counts = np.bincount(sizes, n_rows, capacity + 1).astype(np.int64)
        return _RangeSorted(indexed_df.select(*df.columns, rank.alias("rank")), counts)


def _plan_placements(spark: SparkSession, piece_counts: np.ndarray) -> DataFrame:
    """Compute the sequence and offset for each piece `rank`, given the piece count per length."""
    capacity, n_sequences = len(piece_counts) - 1, 0
    pending = piece_counts
    gaps = _RangeSorted(
        _create_empty_sequences(spark, 0, 0, capacity), 0 * piece_counts
    )
    steps = [spark.createDataFrame([], _PLACEMENTS_SCHEMA).limit(0)]
    while pending.any():
        sweep = Sweep.opening_enough(gaps.counts, pending)
        n_new = int(sweep.gaps[capacity])
        available_gaps = gaps.rows.withColumn("rank", F.col("rank") + n_new)
        if n_new:
            available_gaps = available_gaps.unionByName(
                _create_empty_sequences(spark, n_sequences, n_new, capacity)
            )
        steps.append(
            stage_with_shuffle_cleanup(
                _assign_slots(
                    available_gaps, sweep, _reverse_cumsum(piece_counts) - pending
                ),
                "claims",
            ).rows
        )
        n_sequences = n_sequences + n_new
        pending = sweep.still_waiting()
        if pending.any():
            remaining_gaps = steps[-1].select(F.col("gap").alias("size"), "sequence_id")
            min_length = int(np.flatnonzero(pending)[0])
            gaps = _RangeSorted.of(
                remaining_gaps.where(F.col("size") >= min_length), capacity
            )
    return reduce(DataFrame.unionByName, steps)


def _create_empty_sequences(
    spark: SparkSession, first_id: int, count: int, capacity: int
) -> DataFrame:
    return spark.range(count, numPartitions=1 + count // 100_000).select(
        F.lit(capacity).cast("long").alias("size"),
        (F.col("id") + first_id).alias("sequence_id"),
        F.col("id").alias("rank"),
    )


def _assign_slots(
    gaps: DataFrame, sweep: Sweep, first_pending_rank: np.ndarray
) -> DataFrame:
    """Assign pending pieces to slots, returning one row per slot.

    A sequence's last row holds its remaining space in `gap`. Unused slots have a null `rank`.
    """
    capacity = len(sweep.gaps) - 1
    first_gap_rank = _reverse_cumsum(sweep.gaps) - sweep.gaps

    def match_gaps(
        size: int, ranks: np.ndarray, sequence_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        length, rank = sweep.successors(size, ranks - first_gap_rank[size])
        filled = np.cumsum(length.reshape(len(ranks), -1), axis=1)
        gap = np.zeros_like(filled)
        gap[:, -1] = size - filled[:, -1]
        yield np.where(length > 0, first_pending_rank[length] + rank, -1)
        yield np.repeat(sequence_ids, filled.shape[1])
        yield capacity - size + filled.ravel() - length
        yield gap.ravel()

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for rows in bounded_slices(sweep.slots_per_gap[batch["size"]], 1 << 20):
                sizes, ranks, ids = map(np.asarray, batch[rows].columns)
                matches = (
                    match_gaps(n, ranks[sizes == n], ids[sizes == n])
                    for n in np.unique(sizes)
                )
                rank, *other_columns = map(np.concatenate, zip(*matches))
                names = ["rank", "sequence_id", "offset", "gap"]
                yield pa.record_batch(
                    [pa.array(rank, mask=rank < 0), *other_columns], names
                )

    return gaps.select("size", "rank", "sequence_id").mapInArrow(
        process_partition, _PLACEMENTS_SCHEMA
    )


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]
