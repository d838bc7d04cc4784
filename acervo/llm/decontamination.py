"""Detect benchmark items in documents to keep evaluation data out of the training corpus.

Each item is indexed by its lead shingles: enough of its rarest shingles that a window containing
none of them cannot be a leak (prefix filtering). Wherever a document contains a lead shingle, every
surrounding window of the item's length is compared exactly, so there are no false negatives.
Matching ignores case, punctuation and whitespace.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.llm.arrays import (
    GOLDEN_RATIO,
    bounded_slices,
    find,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
)
from acervo.llm.corpus import (
    map_text_batches,
    stage_with_shuffle_cleanup,
    select_text_columns,
    to_lists,
    exclude_documents,
)
from acervo.llm.words import tokenize_alphanumeric
from acervo.matrices import run_starts
from acervo.operators.relational import skew_safe_join

_FILTER_MASK = (1 << 22) - 1
_SHINGLE_BATCH_SIZE = 1 << 20
_LEAKS_SCHEMA = (
    "doc_id long, item_id long, similarity double, first_word long, n_words long"
)


@dataclass(frozen=True)
class LeakRule:
    """Leak detection criteria and the number of benchmark words to broadcast per corpus scan.

    `similarity` is the minimum weighted fraction of an item's shingles that must occur in a window
    of the item's length. Shingles are weighted by inverse item frequency, so a boilerplate
    instruction alone does not count as a leak.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    words_per_pass: int = 1_000_000


class BenchmarkIndex:
    """An index for finding benchmark items (`item_id, words, shingles, weights`) in texts."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self._rule = rule
        self._item_ids = items["item_id"].combine_chunks()
        self._lengths = np.asarray(pc.list_value_length(items["words"]), np.int64)
        self._spans = self._lengths - rule.shingle_words + 1
        counts = np.asarray(pc.list_value_length(items["shingles"]))
        item_idx = sizes_to_row_indices(counts)
        shingles = np.asarray(pc.list_flatten(items["shingles"]))
        keys = _item_shingle_keys(item_idx, shingles)
        weights = np.asarray(pc.list_flatten(items["weights"]))
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = weights[order]
        self._totals = np.bincount(item_idx, weights)

        weight_order = np.lexsort((shingles, weights, item_idx))
        prefix_sums = sizes_to_offsets(weights[weight_order])
        cumulative_weights = (
            prefix_sums[1:] - prefix_sums[sizes_to_offsets(counts)[item_idx]]
        )
        lead_idx = weight_order[
            cumulative_weights / self._totals[item_idx] >= rule.similarity
        ]
        lead_idx = lead_idx[np.argsort(shingles[lead_idx])]
        self._leads = shingles[lead_idx]
        self._lead_items = item_idx[lead_idx]
        self._may_lead = np.zeros(_FILTER_MASK + 1, bool)
        self._may_lead[self._leads & _FILTER_MASK] = True

    def leaks(self, batch: pa.RecordBatch) -> dict:
        """Return the best window for each matching (text, item) pair, preferring the earliest on ties."""
        words = tokenize_alphanumeric(batch["text"])
        shingles, counts = words.shingles(self._rule.shingle_words)
        offsets = sizes_to_offsets(counts)
        text_idx, item_idx, starts, sizes = self._stretches(
            shingles.view(np.int64), offsets
        )
        matched_weights, window_offsets = np.zeros((2, len(text_idx)), np.int64)
        for chunk in bounded_slices(sizes, _SHINGLE_BATCH_SIZE):
            candidates = shingles[concat_ranges(starts[chunk], sizes[chunk])]
            matched_weights[chunk], window_offsets[chunk] = self._best_windows(
                candidates, item_idx[chunk], sizes[chunk]
            )
        similarity = matched_weights / self._totals[item_idx]
        first_word = starts + window_offsets - offsets[text_idx]
        order = np.lexsort((first_word, -similarity, item_idx, text_idx))
        best = order[run_starts((text_idx * len(self._lengths) + item_idx)[order])]
        best = best[similarity[best] >= self._rule.similarity]
        return {
            "doc_id": batch["doc_id"].take(text_idx[best]),
            "item_id": self._item_ids.take(item_idx[best]),
            "similarity": similarity[best],
            "first_word": first_word[best],
            "n_words": np.minimum(self._lengths[item_idx], words.counts[text_idx])[
                best
            ],
        }

    def _stretches(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, item index, start and size of each candidate region.

        A region is a contiguous run of shingles within one window of an item's lead shingles.
        """
        positions = np.flatnonzero(self._may_lead[shingles & _FILTER_MASK])
        lead_idx = np.searchsorted(self._leads, shingles[positions])
        n_matches = (
            np.searchsorted(self._leads, shingles[positions], "right") - lead_idx
        )
        positions = np.repeat(positions, n_matches)
        item_idx = self._lead_items[concat_ranges(lead_idx, n_matches)]
        order = np.argsort(item_idx, kind="stable")
        positions = positions[order]
        item_idx = item_idx[order]
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        starts = np.maximum(positions - self._spans[item_idx] + 1, offsets[text_idx])
        ends = np.minimum(positions + self._spans[item_idx], offsets[text_idx + 1])
        is_region_start = np.ones(len(item_idx), bool)
        is_region_start[1:] = (item_idx[1:] != item_idx[:-1]) | (
            starts[1:] >= ends[:-1]
        )
        runs = np.flatnonzero(is_region_start)
        return (
            text_idx[runs],
            item_idx[runs],
            starts[runs],
            np.maximum.reduceat(ends, runs) - starts[runs],
        )

    def _best_windows(
        self, shingles: np.ndarray, item_idx: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched weight and offset of the best window in each candidate region."""
        region_idx = sizes_to_row_indices(sizes)
        region_starts = sizes_to_offsets(sizes)[:-1]
        key_idx = find(self._keys, _item_shingle_keys(item_idx[region_idx], shingles))
        hits = np.flatnonzero(key_idx >= 0)
        hits = hits[np.argsort(key_idx[hits], kind="stable")]
        key_idx = key_idx[hits]
        hit_regions = region_idx[hits]
        # Count each shingle once per window by skipping windows that contain an earlier occurrence.
        first_window = np.maximum(
            hits - self._spans[item_idx[hit_regions]] + 1, region_starts[hit_regions]
        )
        repeats = np.flatnonzero(key_idx[1:] == key_idx[:-1])
        first_window[repeats + 1] = np.maximum(
            first_window[repeats + 1], hits[repeats] + 1
        )
        deltas = np.zeros(len(shingles) + 1, np.int64)
        np.add.at(deltas, first_window, self._weights[key_idx])
        np.subtract.at(deltas, hits + 1, self._weights[key_idx])
        window_weights = np.cumsum(deltas[:-1])
        max_weights = np.maximum.reduceat(window_weights, region_starts)
        best = np.flatnonzero(window_weights == max_weights[region_idx])
        return max_weights, best[run_starts(region_idx[best])] - region_starts


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id, item_id, similarity, first_word, n_words` for each item found in each row.

    `benchmark` has columns `item_id, text`. Null or empty texts never match, nor do items that are
    null or shorter than one shingle. Duplicate items count once; duplicate document rows are each
    reported. Documents are never shuffled. A benchmark too large for one pass is split across
    several.
    """
    items = stage_with_shuffle_cleanup(
        _build_weighted_items(benchmark, rule), "items", words=F.sum(F.size("words"))
    )
    n_passes = -(-(items.metrics["words"] or 0) // rule.words_per_pass)
    results = [documents.sparkSession.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
    for pass_idx in range(n_passes):
        shard = items.rows.where(
            F.pmod(F.xxhash64("item_id", "words"), n_passes) == pass_idx
        )
        if len(table := shard.toArrow()):
            results.append(_scan_for_leaks(documents, BenchmarkIndex(table, rule)))
    return reduce(DataFrame.unionByName, results)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id, contaminated, n_items` per id, with its best match's `similarity, item_id`.

    Ties are broken by the smallest `item_id`. A clean document has similarity 0 and a null `item_id`.
    """
    leaks = find_leaks(documents, benchmark, rule)
    combined = leaks.unionByName(
        select_text_columns(documents).select("doc_id"), allowMissingColumns=True
    )
    sort_key = F.when(
        F.col("similarity").isNotNull(), F.struct(-F.col("similarity"), "item_id")
    )
    return combined.groupBy("doc_id").agg(
        (F.count("similarity") > 0).alias("contaminated"),
        F.count_distinct("item_id").alias("n_items"),
        F.nvl(F.max("similarity"), F.lit(0.0)).alias("similarity"),
        F.min_by("item_id", sort_key).alias("item_id"),
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop contaminated rows and any rows that share their `doc_id`, preserving all columns."""
    contaminated_ids = (
        find_leaks(documents, benchmark, rule).select("doc_id").distinct()
    )
    return exclude_documents(
        documents, stage_with_shuffle_cleanup(contaminated_ids, "leaks").rows
    )


def _build_weighted_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each item's words and its distinct shingles, weighted by inverse item frequency."""

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        words = tokenize_alphanumeric(batch["text"])
        return {
            "item_id": batch["doc_id"],
            "words": to_lists(words.hashes, words.counts),
            "shingles": to_lists(*words.shingles(rule.shingle_words)),
        }

    texts = select_text_columns(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    items = map_text_batches(
        texts, tokenize_batch, "item_id long, words array<long>, shingles array<long>"
    )
    items = items.where(F.size("words") >= rule.shingle_words)
    items = stage_with_shuffle_cleanup(
        items.withColumn("item", F.monotonically_increasing_id()), "shingled-items"
    )
    item_shingles = items.rows.select(
        "item", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    # Integer weights (scaled by 1000) sum exactly, so a full copy scores 1 in any summation order.
    weight = F.ceil(1000 * F.log1p(items.count / F.count("*"))).alias("weight")
    weighted = skew_safe_join(
        item_shingles, item_shingles.groupBy("shingle").agg(weight), "shingle", "inner"
    )
    item_weights = weighted.groupBy("item").agg(
        F.collect_list(F.struct("shingle", "weight")).alias("all")
    )
    return items.rows.join(item_weights, "item").select(
        "item_id",
        "words",
        F.col("all.shingle").alias("shingles"),
        F.col("all.weight").alias("weights"),
    )


def _scan_for_leaks(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = documents.sparkSession.sparkContext.broadcast(index)
    return map_text_batches(
        select_text_columns(documents),
        lambda batch: broadcast_index.value.leaks(batch),
        _LEAKS_SCHEMA,
    )


def _item_shingle_keys(item_idx: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.uint64) + item_idx.astype(np.uint64) * GOLDEN_RATIO
