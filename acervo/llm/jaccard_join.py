"""Exact Jaccard similarity self-join of word n-gram sets using prefix trees.

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many unique shingles to reach the threshold, so they are not shuffled further.
3. Sort the remaining sets by a global token order, rarest shingles first. Shingles that occur in
   exactly the same sets are merged into one weighted token. Sets with the same size and tokens, such
   as a template filled in with unique values, share a profile and are compared as one.
4. Apply prefix filtering: two sets can link only if they share a token early in that order. The sets
   with such a token are indexed in a trie and probed against it. Large groups are split into blocks
   and processed one tile (pair of blocks) at a time.
5. Emit per-set link counts and a spanning forest from each tile, never the individual pairs.

Shingles and sets are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.llm.arrays import mix64, sizes_to_offsets
from acervo.llm.components import connected_components
from acervo.llm.corpus import (
    map_text_batches,
    stage_with_shuffle_cleanup,
    select_text_columns,
    to_lists,
)
from acervo.llm.prefix_tree import OrderedSets, PrefixTree
from acervo.llm.words import tokenize_lowercase
from acervo.operators.relational import skew_safe_join

_SIGNATURE_BITS = 52


@dataclass(frozen=True)
class JoinRule:
    """Similarity criteria for linking documents, and block sizes for comparing large groups."""

    shingle_words: int = 5
    similarity: float = 0.8
    block_sets: int = 1024
    block_tokens: int = 1 << 18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must be in (0, 1]"
            )

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10_000)

    def could_link(self, overlap: Column, size: Column) -> Column:
        """Return whether `overlap / size` meets the similarity threshold.

        The test is exact for the size of a union, and only a necessary condition for that of one set.
        """
        return overlap * self.threshold.denominator >= size * self.threshold.numerator


def link_documents(documents: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, n_links` for every row.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's set is its distinct
    shingles, or its whole word sequence if that is shorter than one shingle. Two rows link if the
    Jaccard similarity of their sets is at least the rule's threshold. `component_id` is the smallest
    `doc_id` in the connected component, and `n_links` is the number of other rows linked directly.

    A row with null text, no words or a null `doc_id` has no links and forms its own component.
    Duplicate rows are treated like any other copy of the text.
    """
    summaries = stage_with_shuffle_cleanup(
        _summarise_shingle_sets(documents, rule), "sets"
    ).rows
    distinct_sets = stage_with_shuffle_cleanup(
        _group_identical_sets(summaries.where("set_id is not null"), rule), "classes"
    ).rows
    ordered_sets = _apply_global_token_order(
        documents, distinct_sets.where("may_link"), rule
    )
    profiles = _link_profiles(ordered_sets, rule)
    linked_sets = skew_safe_join(
        ordered_sets.select("set_id", "profile"), profiles, "profile", "inner"
    )

    distinct_sets = distinct_sets.join(linked_sets, "set_id", "left")
    distinct_sets = distinct_sets.withColumn("root", F.coalesce("root", "set_id"))
    component_ids = distinct_sets.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    n_alike_including_self = F.coalesce("alike_rows", "copies", F.lit(1))
    set_components = skew_safe_join(distinct_sets.drop("size"), component_ids, "root")
    return skew_safe_join(summaries.drop("probes"), set_components, "set_id").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (n_alike_including_self - 1 + F.zeroifnull("linked_rows")).alias("n_links"),
    )


def remove_near_duplicates(
    documents: DataFrame, rule: JoinRule = JoinRule()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Unlinked documents are kept, including empty ones and those with a null id. Rows with the same
    non-null id and text are deduplicated.
    """
    canonical_ids = (
        link_documents(documents, rule).where("doc_id = component_id").select("doc_id")
    )
    deduplicated = documents.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return documents.where("doc_id is null").unionByName(deduplicated)


def _build_shingle_sets(
    texts: pa.Array, rule: JoinRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their count and a hash of the set."""
    shingles, counts = tokenize_lowercase(texts).shingles(rule.shingle_words)
    offsets = sizes_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    shingles = shingles[is_new[:-1]]
    offsets = sizes_to_offsets(is_new[:-1])[offsets]
    sums = np.diff(np.append(np.uint64(0), np.cumsum(shingles))[offsets])
    return shingles, np.diff(offsets), mix64(sums).view(np.int64)


def _summarise_shingle_sets(documents: DataFrame, rule: JoinRule) -> DataFrame:
    """Return each row's `set_id`, `size` and `probes`, the sample of its shingles below a hash cutoff.

    The sample is large enough to prove that a mostly unique text cannot link. Any text that cannot
    be pruned this way is compared in full, so the sampling rate affects only performance.
    """
    hash_cutoff = np.uint64(min(1.7 * (1 - rule.similarity), 0.999) * 2**64)

    def summarise_batch(batch: pa.RecordBatch) -> dict:
        shingles, sizes, set_ids = _build_shingle_sets(batch["text"], rule)
        is_probe = shingles < hash_cutoff
        is_unlinkable = (sizes == 0) | np.asarray(batch["doc_id"].is_null())
        return {
            "doc_id": batch["doc_id"],
            "set_id": pa.array(set_ids, mask=is_unlinkable),
            "size": sizes,
            "probes": to_lists(
                shingles[is_probe],
                np.diff(sizes_to_offsets(is_probe)[sizes_to_offsets(sizes)]),
            ),
        }

    schema = "doc_id long, set_id long, size long, probes array<long>"
    return map_text_batches(select_text_columns(documents), summarise_batch, schema)


def _group_identical_sets(summaries: DataFrame, rule: JoinRule) -> DataFrame:
    """Return `set_id, size, copies, first_id, may_link` for each distinct set."""
    probes = summaries.select("set_id", F.explode("probes").alias("shingle")).groupBy(
        "shingle"
    )
    probes = probes.agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("last_set_id")
    )
    unique_counts = probes.where("set_id = last_set_id").groupBy("set_id").count()
    distinct_sets = summaries.groupBy("set_id").agg(
        F.max("size").alias("size"),
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
    )
    may_link = rule.could_link(F.col("size") - F.nvl("count", F.lit(0)), F.col("size"))
    sets_with_counts = distinct_sets.join(unique_counts, "set_id", "left")
    return sets_with_counts.select(*distinct_sets.columns, may_link.alias("may_link"))


def _apply_global_token_order(
    documents: DataFrame, candidate_sets: DataFrame, rule: JoinRule
) -> DataFrame:
    """Return `set_id, profile, size, copies, tokens, weights, leads` with tokens sorted rarest first.

    `leads` holds the set's prefix tokens. Any two linked sets share at least one of them.
    """

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingles, sizes, set_ids = _build_shingle_sets(batch["text"], rule)
        is_candidate = set_ids == np.asarray(batch["set_id"])
        return {
            "set_id": set_ids[is_candidate],
            "shingles": to_lists(shingles, sizes).filter(is_candidate),
        }

    representatives = candidate_sets.select(F.col("first_id").alias("doc_id"), "set_id")
    texts = select_text_columns(documents).join(representatives, "doc_id").distinct()
    sets = stage_with_shuffle_cleanup(
        map_text_batches(texts, shingle_batch, "set_id long, shingles array<long>"),
        "shingles",
    )
    set_shingles = sets.rows.select("set_id", F.explode("shingles").alias("shingle"))

    frequency_bits = F.shiftleft(F.floor(32 * F.log2(F.count("*"))), _SIGNATURE_BITS)
    token = frequency_bits + F.shiftrightunsigned(
        F.bit_xor("set_id"), 64 - _SIGNATURE_BITS
    )
    shared_shingles = (
        set_shingles.groupBy("shingle")
        .agg(F.when(F.count("*") > 1, token).alias("token"))
        .dropna()
    )
    tokens = (
        skew_safe_join(set_shingles, shared_shingles, "shingle", "inner")
        .groupBy("set_id", "token")
        .count()
    )
    suffix_weight = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(F.desc("token"))
    )
    entries = F.sort_array(F.collect_list(F.struct("token", "count", "rest"))).alias(
        "entries"
    )
    ordered_sets = (
        tokens.withColumn("rest", suffix_weight).groupBy("set_id").agg(entries)
    )
    prefix = F.filter(
        "entries", lambda entry: rule.could_link(entry["rest"], F.col("size"))
    )
    ordered_sets = ordered_sets.join(candidate_sets, "set_id").select(
        "set_id",
        F.xxhash64("size", "entries").alias("profile"),
        "size",
        "copies",
        F.col("entries.token").alias("tokens"),
        F.col("entries.count").alias("weights"),
        prefix["token"].alias("leads"),
    )
    staged_sets = stage_with_shuffle_cleanup(
        ordered_sets.where(F.size("leads") > 0), "ordered-sets"
    ).rows
    sets.release()
    return staged_sets


def _link_profiles(sets: DataFrame, rule: JoinRule) -> DataFrame:
    """Return the component `root` and linked row counts for each `profile` with at least one link.

    `linked_rows` counts the linked rows in other profiles. `alike_rows` counts the profile's own
    rows if its sets link to each other, and is null otherwise.
    """
    profiles = sets.groupBy(sets.drop("set_id", "copies").columns)
    profiles = stage_with_shuffle_cleanup(
        profiles.agg(F.sum("copies").alias("copies")), "profiles"
    ).rows
    links = stage_with_shuffle_cleanup(_traverse_tiles(profiles, rule), "links").rows
    components = connected_components(links.select("profile", "root")).toDF(
        "profile", "root"
    )
    degrees = links.groupBy("profile").agg(F.sum("linked_rows").alias("linked_rows"))
    overlap = F.aggregate(
        "weights", F.lit(0).cast("long"), lambda total, weight: total + weight
    )
    alike_rows = F.when(
        rule.could_link(overlap, 2 * F.col("size") - overlap), F.col("copies")
    )
    return (
        profiles.select("profile", alike_rows.alias("alike_rows"))
        .join(degrees, "profile", "left")
        .where("alike_rows is not null or linked_rows is not null")
        .join(components, "profile", "left")
        .withColumn("root", F.coalesce("root", "profile"))
    )


def _traverse_tiles(profiles: DataFrame, rule: JoinRule) -> DataFrame:
    """Return `profile, root, linked_rows` for each tile in which a profile has links.

    Prefix tokens are grouped by the smallest profile that has them in its prefix. This acts as a
    MinHash: the many prefix tokens of a near-duplicate cluster are grouped together, so the cluster
    is compared a few times instead of once per token.
    """
    members = profiles.select(
        "profile", F.size("tokens").alias("n"), F.explode("leads").alias("lead")
    )
    groups = members.groupBy("lead").agg(
        F.when(F.count("*") > 1, F.min("profile")).alias("group")
    )
    members = skew_safe_join(members, groups.dropna(), "lead", "inner").groupBy(
        "profile", "n", "group"
    )
    members = stage_with_shuffle_cleanup(
        members.agg(F.collect_list("lead").alias("leads")), "members"
    ).rows
    blocks_needed = F.greatest(
        F.count("*") / rule.block_sets, F.sum("n") / rule.block_tokens
    )
    block_counts = members.groupBy("group").agg(
        F.least(F.ceil(blocks_needed), F.count("*")).alias("n_blocks")
    )
    tiles = skew_safe_join(members, block_counts, "group", "inner").select(
        "profile",
        "group",
        "leads",
        F.pmod("profile", "n_blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("facing"),
    )
    tile_keys = {
        "low": F.least("block", "facing"),
        "high": F.greatest("block", "facing"),
    }
    grouped = (
        tiles.withColumns(tile_keys)
        .join(profiles.drop("leads"), "profile")
        .groupBy("group", *tile_keys)
    )
    schema = "profile long, root long, linked_rows long"
    return grouped.applyInArrow(lambda tile: _link_tile(tile, rule), schema)


def _link_tile(tile: pa.Table, rule: JoinRule) -> pa.Table:
    """Build a trie from one block and probe it with the other.

    A pair is matched only in the group of its first shared token, so each link is counted once.
    """
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    prefix_tokens = np.unique(pc.list_flatten(tile["leads"]))
    ids, copies, block = (
        tile[name].to_numpy() for name in ("profile", "copies", "block")
    )
    build_idx = np.flatnonzero(block == low)
    probe_idx = np.flatnonzero(block == high)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    if len(build_idx) and len(probe_idx):
        trie = PrefixTree(_to_ordered_sets(tile.take(build_idx)))
        probe_sets = _to_ordered_sets(tile.take(probe_idx))
        adjacency[np.ix_(build_idx, probe_idx)] = trie.similar(
            probe_sets, rule.threshold, prefix_tokens
        )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    has_links = adjacency.any(axis=1)
    columns = {
        "profile": ids,
        "root": _find_component_roots(adjacency, ids),
        "linked_rows": adjacency @ copies,
    }
    return pa.table({name: values[has_links] for name, values in columns.items()})


def _to_ordered_sets(table: pa.Table) -> OrderedSets:
    tokens, weights = (
        np.asarray(pc.list_flatten(table[name])) for name in ("tokens", "weights")
    )
    counts = np.asarray(pc.list_value_length(table["tokens"]))
    return OrderedSets(tokens, weights, counts, table["size"].to_numpy())


def _find_component_roots(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
