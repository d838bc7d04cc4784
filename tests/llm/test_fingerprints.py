"""Tests for word and shingle hashing and closed-syncmer fingerprints."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acervo.llm.arrays import GOLDEN_RATIO
from acervo.llm.fingerprints import (
    Anchors,
    Syncmers,
    fingerprint,
    likeness,
    list_anchors,
)
from acervo.llm.words import tokenize_lowercase
from tests.llm import by_hand, texts
from tests.support import collect_sorted_rows

TEXT_LISTS_STRATEGY = st.lists(
    st.text() | st.text("aAb \n\0", max_size=60), min_size=1, max_size=5
)


def fingerprint_similarity(left: str, right: str) -> float:
    return (
        Syncmers()
        .anchors(pa.array([left]))
        .likeness(Syncmers().anchors(pa.array([right])))[0]
    )


@given(TEXT_LISTS_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(batch, width):
    hashes, counts = tokenize_lowercase(pa.array(["before", *batch])[1:]).shingles(
        width
    )
    shingles = [
        [
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(by_hand.words, batch)
    ]
    assert counts.tolist() == list(map(len, shingles))
    shingles = sum(shingles, [])
    assert len(set(shingles)) == len(set(hashes)) == len(set(zip(shingles, hashes)))


@given(
    TEXT_LISTS_STRATEGY, st.sampled_from([Syncmers(5, 2), Syncmers(12, 8), Syncmers()])
)
def test_anchors_are_closed_syncmers_and_round_trip_as_strings(batch, config):
    def smer_rank(s_mer: bytes) -> int:
        inverted = (
            int.from_bytes(bytes(255 - byte for byte in s_mer), "little")
            << 64 - 8 * config.s
        )
        return -(inverted * int(GOLDEN_RATIO) % 2**64 >> 32)

    expected = []
    for text in filter(None, batch):
        padded = text.encode().join([b"\xff" * (config.k - 1)] * 2)
        ranks = [
            smer_rank(padded[n : n + config.s])
            for n in range(len(padded) - config.s + 1)
        ]
        windows = [
            ranks[n : n + config.k - config.s + 1]
            for n in range(len(padded) - config.k + 1)
        ]
        ends = [
            n + 1
            for n, window in enumerate(windows)
            if min(window) in (window[0], window[-1])
        ]
        assert np.diff([0, *ends]).max() <= config.k - config.s
        expected += ends
    anchors = config.anchors(pa.array(batch))
    assert anchors.ends.tolist() == expected
    parsed = Anchors.parse(anchors.fingerprints())
    assert all(map(np.array_equal, vars(parsed).values(), vars(anchors).values()))


@given(TEXT_LISTS_STRATEGY, TEXT_LISTS_STRATEGY)
def test_similarity_is_symmetric_and_one_for_identical_texts(base_parts, extra_parts):
    left = "".join(base_parts)
    right = "".join(base_parts[1:] + extra_parts)
    assert (
        0
        <= fingerprint_similarity(left, right)
        == fingerprint_similarity(right, left)
        <= 1
        == fingerprint_similarity(left, left)
    )


def test_similarity_measures_overlap_regardless_of_position():
    first, second, third = (texts.generate_text(seed, 500) for seed in range(3))
    assert fingerprint_similarity(first + second, first + third) == pytest.approx(
        0.5, abs=0.07
    )
    assert fingerprint_similarity(first + second, third + first) == pytest.approx(
        0.5, abs=0.07
    )
    assert fingerprint_similarity(first + second, second + first) > 0.95
    assert (
        fingerprint_similarity(first, second) == fingerprint_similarity(first, "") == 0
    )


def test_edge_case_fingerprints_match_iff_texts_match(odd):
    fingerprints_df = odd.select(
        F.nvl("text", F.lit("")).alias("text"), fingerprint("text").alias("own")
    )
    null_string = F.lit(None).cast("string")
    rows = collect_sorted_rows(
        fingerprints_df.withColumns(
            {"a": likeness("own", "own"), "b": likeness("own", null_string)}
        )
    )
    assert (
        len({row[0] for row in rows}) == len({row[1] for row in rows}) == len(set(rows))
    )
    assert all(row[2:] == (1, row[0] == "") for row in rows)
    assert (
        collect_sorted_rows(odd.where("doc_id = 999").select(fingerprint("text"))) == []
    )


def test_anchors_locate_a_shared_passage(spark):
    passage = texts.generate_text(1, 60)
    prefix = texts.generate_text(2, 30)
    suffix = texts.generate_text(3, 90)
    rows = [(1, f"{prefix} {passage}"), (2, f"{passage} {suffix}"), (3, None)]
    anchors = collect_sorted_rows(list_anchors(texts.make_text_df(spark, rows)))
    spans = [
        {
            anchor: text.encode()[start:end]
            for anchor_doc_id, anchor, start, end in anchors
            if anchor_doc_id == doc_id
        }
        for doc_id, text in rows
    ]
    shared = spans[0].keys() & spans[1].keys()
    assert len(shared) > 10 and not spans[2]
    assert all(
        spans[0][anchor] == spans[1][anchor] in passage.encode() for anchor in shared
    )
