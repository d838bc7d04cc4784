"""Tests for the prefix tree, connected components and the Jaccard similarity join."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acervo.llm.components import connected_components
from acervo.llm.jaccard_join import JoinRule, link_documents, remove_near_duplicates
from acervo.llm.prefix_tree import OrderedSets, PrefixTree
from tests.llm import by_hand, texts
from tests.support import assert_same_rows, collect_sorted_rows

# Each set is (tokens, number of elements unique to the set). Token t has weight t % 3 + 1.
SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
)


def weight(tokens) -> int:
    return sum(token % 3 + 1 for token in tokens)


def make_ordered_sets(sets: list[tuple]) -> OrderedSets:
    tokens = np.concatenate([sorted(token_set) for token_set, _ in sets])
    sizes = np.array([weight(token_set) + n_unshared for token_set, n_unshared in sets])
    return OrderedSets(
        tokens,
        tokens % 3 + 1,
        np.array([len(token_set) for token_set, _ in sets]),
        sizes,
    )


@given(
    SETS_STRATEGY,
    SETS_STRATEGY,
    st.sampled_from(["0.3", "0.5", "0.8", "1"]),
    st.sets(st.integers(0, 7)),
)
def test_prefix_tree_matches_brute_force_search(
    indexed_sets, probe_sets, threshold, excluded_tokens
):
    def is_match(left, n_left_unshared, right, n_right_unshared):
        union = weight(left | right) + n_left_unshared + n_right_unshared
        similarity = Fraction(weight(left & right), union)
        return (
            similarity >= Fraction(threshold)
            and min(left & right) not in excluded_tokens
        )

    leading_tokens = np.setdiff1d(np.arange(8), list(excluded_tokens))
    matches = PrefixTree(make_ordered_sets(indexed_sets)).similar(
        make_ordered_sets(probe_sets), Fraction(threshold), leading_tokens
    )
    assert matches.tolist() == [
        [is_match(*left, *right) for right in probe_sets] for left in indexed_sets
    ]


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, n) for n in range(100, 600)),
        (7000, 7000),
    ] * 2
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(n, -20) for n in range(-19, 20)] + [
        (n, 100) for n in [*range(101, 600), 900]
    ]
    assert collect_sorted_rows(components_df) == expected


@pytest.mark.parametrize(
    "rule",
    [
        JoinRule(4, 0.85),
        JoinRule(5, 0.8, block_sets=12),
        JoinRule(1, 0.5, block_tokens=600),
    ],
)
def test_links_match_all_pairs_comparison(spark, rule):
    base = texts.generate_text(1, 90)
    footer = texts.generate_text(2, 30)
    batch = [texts.edited(base, seed, seed % 4) for seed in range(50)]
    batch += [
        f"{texts.generate_text(seed, seed % 9)} {footer}" for seed in range(100, 140)
    ]
    source_words = texts.generate_text(3, 130).split()
    batch += [" ".join(source_words[start : start + 100]) for start in range(0, 30, 6)]
    batch += [texts.generate_text(seed, 40) for seed in range(200, 220)]
    # These meet the thresholds 17/20 and 4/5 exactly, or miss them by one shingle.
    batch += [texts.generate_text(4, n) for n in (23, 20, 19)] + [
        texts.generate_text(5, n) for n in (14, 12, 11)
    ]
    rows = list(enumerate(batch))
    expected = by_hand.compute_jaccard_components(
        rows, rule.shingle_words, str(rule.similarity)
    )
    assert_same_rows(
        collect_sorted_rows(link_documents(texts.make_text_df(spark, rows), rule)),
        expected,
    )


def test_join_scales_to_large_cluster_of_templated_documents(spark):
    n, template = 60_000, texts.generate_text(1, 30)
    text_col = F.concat_ws(
        " ", F.lit(template), "id", F.when(F.col("id") % 2 == 0, "more")
    )
    linked_df = link_documents(
        spark.range(n).select("id", text_col).toDF("doc_id", "text")
    )
    assert collect_sorted_rows(
        linked_df.groupBy("component_id", "n_links").count()
    ) == [(0, n - 1, n)]


def test_links_and_deduplicates_edge_case_rows(odd):
    expected = by_hand.compute_jaccard_components(texts.odd_documents(), 5, "0.8")
    assert_same_rows(collect_sorted_rows(link_documents(odd)), expected)
    deduplicated_df = remove_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    retained_rows = set(texts.odd_documents()) - {(1, "A"), (3, "tie of words")}
    assert_same_rows(
        collect_sorted_rows(deduplicated_df),
        [(*row, *texts.CONFLICTING_COLUMN_NAMES) for row in retained_rows],
    )
