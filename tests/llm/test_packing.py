"""Tests for tokenizers, the token count cache and best-fit sequence packing."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acervo.llm import tokenizer
from acervo.llm.corpus import map_text_batches
from acervo.llm.packing import Sweep, assemble_sequences, tokenize_and_split, pack
from acervo.llm.token_counts import CountCache, count_tokens
from acervo.llm.tokenizer import Tokenizer
from tests.by_hand.basics import group_by
from tests.llm import by_hand, texts
from tests.support import assert_same_rows, collect_sorted_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    *"aAzÀÿßİΣ.,!?'1 \t\n\v ́\x1c😀",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "the",
]


@pytest.fixture(scope="module")
def loaded(spark):
    return {file: Tokenizer.load(spark, file) for file in (WORD_BPE, BYTE_BPE, PIECES)}


def assert_contiguous_packing(placements: list[tuple], capacity: int) -> int:
    """Validate `(sequence_id, offset, length)` rows and return the number of sequences."""
    sequences = group_by(sorted(placements), lambda placement: placement[0])
    for pieces in sequences.values():
        ends = np.cumsum([length for *_, length in pieces]).tolist()
        assert [offset for _, offset, _ in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE, PIECES])
@hypothesis_settings(deadline=None)
@given(
    batch=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
    )
)
def test_token_ids_match_reference_library(loaded, file, batch):
    ids, counts = loaded[file].encode(pa.array(batch, pa.string()))
    expected = [by_hand.encode_token_ids(text, file) for text in batch]
    assert ids.tolist() == sum(expected, []) and counts.tolist() == list(
        map(len, expected)
    )


def test_full_word_cache_does_not_change_token_ids(loaded, monkeypatch):
    monkeypatch.setattr(tokenizer, "_loaded", {})
    monkeypatch.setattr(tokenizer, "_MEMO_SLOTS", 16)
    monkeypatch.setattr(tokenizer, "_MEMO_IDS", 1500)
    for seed in (1, 1, 2, 1, 3):
        text = texts.generate_text(seed, 300)
        ids, _ = loaded[WORD_BPE].encode(pa.array([text]))
        assert ids.tolist() == by_hand.encode_token_ids(text, WORD_BPE)


def test_small_word_cache_uses_little_memory_and_preserves_large_ids():
    class FakeNumericEncoder:
        def encode(self, words):
            return np.array(words.to_pylist(), np.uint32), np.ones(len(words), np.int64)

    tracemalloc.start()
    cached_encoder = tokenizer._CachedWordEncoder(FakeNumericEncoder())
    encoded = [
        cached_encoder.encode(pa.array([text]))[0].tolist()
        for text in ("7 65535", "65536 7 65535")
    ]
    allocated_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert encoded == [[7, 65535], [65536, 7, 65535]]
    assert allocated_bytes < 20 << 20


def test_workers_evict_tokenizer_when_next_step_starts(spark, loaded):
    def count_loaded(_):
        return {"n": [len(tokenizer._loaded)]}

    documents_df = spark.range(32, numPartitions=32).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    assert len(tokenize_and_split(documents_df, loaded[WORD_BPE], 1).collect()) == 32
    assert set(
        collect_sorted_rows(map_text_batches(documents_df, count_loaded, "n long"))
    ) == {(0,)}


def test_cache_encodes_each_distinct_text_once_per_tokenizer(
    spark, odd, loaded, tmp_path
):
    cache = CountCache(spark, tmp_path)
    rows = texts.odd_documents()
    n_distinct = len({text or "" for _, text in rows})
    assert count_tokens(odd, loaded[PIECES], cache).n_encoded == n_distinct

    rows.append((99, "a new text"))
    second_run = count_tokens(texts.make_text_df(spark, rows), loaded[PIECES], cache)
    expected = [
        (i, len((t or "").encode()), len(by_hand.encode_token_ids(t, PIECES)))
        for i, t in rows
    ]
    assert second_run.n_encoded == 1
    assert_same_rows(collect_sorted_rows(second_run.rows), expected)
    assert count_tokens(odd, loaded[PIECES], cache).n_encoded == 0
    assert (
        count_tokens(odd, loaded[WORD_BPE], cache, F.lower).n_encoded == n_distinct - 1
    )


@given(
    st.lists(st.integers(1, 12), max_size=30), st.lists(st.integers(1, 12), max_size=30)
)
def test_sweep_assigns_gaps_by_best_fit_decreasing(lengths, gaps):
    lengths = [12, *lengths]
    free_gaps = sorted(gaps)
    expected = []
    for length in sorted(lengths, reverse=True):
        for gap in [gap for gap in free_gaps if gap >= length][:1]:
            free_gaps.remove(gap)
            expected.append((gap, length))
    sweep = Sweep(np.bincount(np.int64(gaps), minlength=13), np.bincount(lengths))
    assignments = [
        (gap, *piece)
        for gap in set(gaps)
        for piece in zip(*sweep.successors(gap, np.arange(gaps.count(gap))))
        if piece[0]
    ]
    assert sorted(assignment[:2] for assignment in assignments) == sorted(expected)
    assigned_counts = sweep.waiting - sweep.still_waiting()
    ranks = [
        (length, rank)
        for length in range(13)
        for rank in range(assigned_counts[length])
    ]
    assert sorted(assignment[1:] for assignment in assignments) == ranks


def test_edge_case_documents_round_trip_through_packing(odd, loaded):
    packed_df = pack(
        tokenize_and_split(odd, loaded[WORD_BPE], end_id=1, capacity=64), 64
    ).cache()
    pieces_df = packed_df.select("doc_id", "piece", "start", "length", F.crc32("ids"))
    assert_same_rows(
        collect_sorted_rows(pieces_df), by_hand.pieces(texts.odd_documents(), 64)
    )
    assert_contiguous_packing(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 64
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_pack_handles_skewed_piece_lengths(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    lengths = [1 if n % 3 == 0 else rng.randint(1, 16) for n in range(1500)]
    rows = [(n, 0, length, "kept", "replaced") for n, length in enumerate(lengths)]
    schema = "doc_id long, piece int, length long, rank string, offset string"
    packed_rows = collect_sorted_rows(
        pack(spark.createDataFrame(rows, schema), 16),
        "sequence_id",
        "offset",
        "length",
        "rank",
    )
    assert [row[3] for row in packed_rows] == ["kept"] * len(rows)
    n_sequences = assert_contiguous_packing([row[:3] for row in packed_rows], 16)
    assert n_sequences == by_hand.count_best_fit_decreasing_bins(lengths, 16)


@pytest.mark.parametrize("length", [None, 0, 17])
def test_pack_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            16,
        )
