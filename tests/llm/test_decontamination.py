"""Tests for sliding-window SimHash, the Hamming index and benchmark leak detection."""

import numpy as np
import pytest

from acervo.llm.decontamination import (
    LeakRule,
    find_leaks,
    flag_contaminated,
    remove_contaminated,
)
from acervo.llm.simhash import HammingIndex, WindowHashes
from tests.llm import by_hand, texts
from tests.support import assert_same_rows, collect_sorted_rows

BENCHMARK_LENGTHS = [5, 6, 14, 33, 60, 400]
BENCHMARK_ITEMS = [
    (n, texts.generate_text(100 + n, length))
    for n, length in enumerate(BENCHMARK_LENGTHS)
]


def make_contaminated_text(seed: int, passage: str) -> str:
    return (
        f"{texts.generate_text(seed, 17)} {passage} {texts.generate_text(seed + 1, 40)}"
    )


@pytest.mark.parametrize("size", [1, 15, 255])
def test_window_hash_matches_bitwise_majority(size):
    features = np.random.default_rng(0).integers(0, 2**64, 700, np.uint64)
    features[300:] = 2**64 - 1
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    votes = [
        bits[n : n + size].sum(axis=0) > size / 2
        for n in range(len(features) - size + 1)
    ]
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(majority)) for majority in votes
    ]
    assert WindowHashes(features).of_size(size).tolist() == expected
    assert len(WindowHashes(features[: size - 1]).of_size(size)) == 0


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_index_finds_exactly_the_fingerprints_within_its_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.tile(rng.integers(0, 2**64, 100, np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 12]) for n in range(3000)
    ]
    queries = np.resize(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


@pytest.mark.parametrize("words_per_pass", [1_000_000, 200])
def test_leaks_match_brute_force_window_search(spark, words_per_pass):
    long_text = BENCHMARK_ITEMS[-1][1]
    passages = [text for _, text in BENCHMARK_ITEMS] + [
        f"{BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[3][1]}"
    ]
    passages += [
        BENCHMARK_ITEMS[3][1].upper().replace(" ", ",\n “"),
        texts.edited(long_text, 1, 8),
    ]
    passages += [" ".join(long_text.split()[:n]) for n in (340, 300)]
    passages += [" ".join(reversed(BENCHMARK_ITEMS[4][1].split()))]
    documents = [
        (n, make_contaminated_text(2 * n, passage))
        for n, passage in enumerate(passages)
    ]
    documents += [(50, BENCHMARK_ITEMS[0][1]), (51, " ".join(long_text.split()[40:]))]
    halves = np.array_split(BENCHMARK_ITEMS[4][1].split(), 2)
    documents += [(60 + n, " ".join(half)) for n, half in enumerate(halves)]
    leaks_df = find_leaks(
        texts.make_text_df(spark, documents).coalesce(1).sortWithinPartitions("doc_id"),
        texts.make_text_df(spark, BENCHMARK_ITEMS, "item_id"),
        LeakRule(words_per_pass=words_per_pass),
    )
    leaks = collect_sorted_rows(leaks_df)
    expected = [
        (*pair, score)
        for pair, score in by_hand.leaks(documents, BENCHMARK_ITEMS).items()
        if score >= 0.8
    ]
    assert_same_rows([leak[:3] for leak in leaks], expected)
    assert {leak[0] for leak in leaks} == {*range(10), 50, 51}
    assert leaks[:6] == [
        (n, n, 1.0, 17, length) for n, length in enumerate(BENCHMARK_LENGTHS)
    ]


def test_finds_all_truncated_or_edited_items_above_threshold(spark):
    # The benchmark items and their perturbed variants are synthetic.
    items = [(n, texts.generate_text(5000 + n, n)) for n in range(15, 60)]
    items += [(60, f"{texts.generate_text(5060, 9)} " * 4)]
    documents = []
    for _, text in items:
        words = text.split()
        n_trimmed, middle = (len(words) - 4) // 5, len(words) // 2
        variants = [words[:-n_trimmed], words[n_trimmed:], words[: -n_trimmed - 1]]
        variants += [
            words[:middle] + ["other"] + words[middle + n_replaced :]
            for n_replaced in (0, 1, 2)
        ]
        for passage in map(" ".join, variants):
            documents += [passage, make_contaminated_text(len(documents), passage)]
    documents = list(enumerate(documents))
    leaks_df = find_leaks(
        texts.make_text_df(spark, documents),
        texts.make_text_df(spark, items, "item_id"),
    )
    leaks = collect_sorted_rows(leaks_df, "doc_id", "item_id", "similarity")
    expected = [
        (*pair, score)
        for pair, score in by_hand.leaks(documents, items).items()
        if score >= 0.8
    ]
    assert len(leaks) == len(expected) > 4 * len(items)
    assert_same_rows(leaks, expected)


def test_shared_instruction_is_not_flagged_as_leak(spark):
    instruction = texts.generate_text(1, 45)
    items = [(n, f"{instruction} {texts.generate_text(n + 2, 6)}") for n in range(40)]
    documents_df = texts.make_text_df(
        spark,
        [
            (1, make_contaminated_text(70, instruction)),
            (2, make_contaminated_text(80, items[3][1])),
        ],
    )
    flags = collect_sorted_rows(
        flag_contaminated(documents_df, texts.make_text_df(spark, items, "item_id"))
    )
    assert flags == [(1, False, 0, 0.0, None), (2, True, 1, 1.0, 3)]


def test_handles_edge_case_documents_and_benchmark_items(spark, odd):
    suffix = " ".join(texts.generate_text(0, 12_000).split()[-20:])
    items = [(1, None), (2, ""), (3, "tie of words"), (5, suffix), (4, suffix)] * 2
    benchmark_df = texts.with_conflicting_columns(texts.make_text_df(spark, items))
    benchmark_df = benchmark_df.withColumn("item_id", benchmark_df["doc_id"])
    flags = collect_sorted_rows(flag_contaminated(odd, benchmark_df))
    assert len(flags) == len({doc_id for doc_id, _ in texts.odd_documents()})
    assert [flag for flag in flags if flag[1]] == [(8, True, 2, 1.0, 4)]
    clean_rows = collect_sorted_rows(remove_contaminated(odd, benchmark_df))
    assert clean_rows == [row for row in collect_sorted_rows(odd) if row[0] != 8]
    assert collect_sorted_rows(find_leaks(odd, benchmark_df.limit(0))) == []
