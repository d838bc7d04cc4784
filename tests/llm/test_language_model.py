"""Tests for the Chinese restaurant process sampler, packed shuffle and bigram language model."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from acervo.llm import shards
from acervo.llm.language_model import (
    ModelSettings,
    fit_language_model,
    get_bigram_indices,
    score_texts,
    extract_token_keys,
)
from acervo.llm.seating import sample_concentration, sample_table_counts
from acervo.llm.words import tokenize_lowercase
from tests.llm import by_hand, texts
from tests.support import assert_same_rows, collect_sorted_rows

SMALL_MODEL_SETTINGS = ModelSettings(burn_in=1, samples=2, min_shards=5)
VOCABULARY = ["red", "green", "apple", "leaf", "the"]


@pytest.fixture(scope="module")
def model(spark):
    sentences = ["the red apple", "The green leaf", "the red leaf", "the " * 40] * 5
    return fit_language_model(
        texts.make_text_df(spark, list(enumerate(sentences))), SMALL_MODEL_SETTINGS
    )


def exact_table_count_probabilities(
    customers: int, rate: float, discount: float
) -> np.ndarray:
    """Compute the exact table count distribution by summing seating weights, customer by customer."""
    weights = np.array([0.0, 1.0])
    for n_seated in range(1, customers):
        existing_table_weights = weights * (
            n_seated - discount * np.arange(n_seated + 1)
        )
        weights = np.append(existing_table_weights, 0) + np.append(0, weights * rate)
        weights /= weights.sum()
    return weights


@pytest.mark.parametrize("discount", [0.2, 0.75])
@pytest.mark.parametrize(
    ("customers", "rate"), [(1, 5), (2, 0.3), (9, 2), (300, 8), (3000, 40)]
)
def test_sampled_table_counts_match_exact_distribution(customers, rate, discount):
    counts_and_rates = np.full(20_000, customers), np.full(20_000, rate)
    samples = sample_table_counts(*counts_and_rates, discount, np.random.default_rng(0))
    frequencies = np.bincount(samples, minlength=customers + 1) / len(samples)
    assert (
        np.abs(
            np.cumsum(
                frequencies - exact_table_count_probabilities(customers, rate, discount)
            )
        ).max()
        < 0.03
    )


def test_concentration_is_recovered_from_simulated_table_counts():
    rng = np.random.default_rng(0)
    table_counts = np.ones(300, int)
    for n_seated in range(1, 200):
        table_counts += rng.random(300) < (30 + 0.5 * table_counts) / (30 + n_seated)
    assert sample_concentration(
        np.full(300, 200), table_counts, 0.5, rng
    ) == pytest.approx(30, 0.2)


@given(arrays(np.int64, st.tuples(st.integers(1, 4), st.integers(0, 20))))
def test_packed_records_round_trip(records):
    assert np.array_equal(shards.unpack(pa.scalar(shards.pack(records))), records)


@given(arrays(np.int64, st.tuples(st.integers(2, 4), st.integers(0, 20))))
def test_packed_pairs_round_trip(records):
    assert np.array_equal(
        shards.unpack_pairs(pa.scalar(shards.pack_pairs(records))), records
    )


def test_words_with_partial_hash_collision_do_not_share_counts(spark):
    words = np.array([f"w{n}" for n in range(30_000)])
    low_bits = tokenize_lowercase(pa.array(words)).hashes % (1 << 24)
    word, colliding_word = words[low_bits == Counter(low_bits).most_common(1)[0][0]][:2]
    training_df = texts.make_text_df(
        spark,
        list(enumerate([f"red {word} apple", f"green {colliding_word} leaf"] * 50)),
    )
    eval_texts = [f"red {word} apple", f"red {word} leaf", f"red {colliding_word} leaf"]
    model = fit_language_model(training_df, SMALL_MODEL_SETTINGS)
    scored_df = score_texts(
        texts.make_text_df(spark, list(enumerate(eval_texts))), model
    )
    seen_score, *unseen_scores = (
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    )
    assert seen_score > max(unseen_scores) + 1


def test_mean_predictions_sum_to_one_and_match_scores(spark, model):
    seatings, groups, context_counts, word_counts, bigram_counts = (
        model.totals.seatings,
        {},
        {},
        {},
        {},
    )
    for group, *blocks in zip(*model.words.toArrow().columns):
        for counts, records in zip(
            (context_counts, word_counts), map(shards.unpack, blocks)
        ):
            counts |= dict(zip(records[0], records[1:].T))
            groups[group.as_py()] = records[0]
    for shard, block in zip(*model.single.union(model.repeated).toArrow().columns):
        records, group_ids = shards.unpack(block), divmod(shard.as_py(), model.n_groups)
        pairs = zip(
            *(
                groups[group_id][indices]
                for group_id, indices in zip(group_ids, get_bigram_indices(records[0]))
            )
        )
        bigram_counts |= dict(zip(pairs, records[1:].T * np.ones(1 + len(seatings))))
    words = [*VOCABULARY, "unknown", ""]
    keys = dict(zip(words, extract_token_keys(pa.array([" ".join(words)]))[0]))
    assert bigram_counts[keys["the"], keys["the"]][0] == 195
    assert bigram_counts[keys["the"], keys["red"]][0] == 10

    def mean_probability(context_key: int, word_key: int) -> float:
        zeros = np.zeros(1 + 2 * len(seatings))
        bigram = bigram_counts.get((context_key, word_key), zeros)
        context = context_counts.get(context_key, zeros)
        samples = enumerate(
            zip(seatings, word_counts.get(word_key, zeros)[1:].reshape(-1, 2)), 1
        )
        return np.mean(
            [
                s.predict(bigram[[0, n]], context[[0, n]], unigram)
                for n, (s, unigram) in samples
            ]
        )

    for context_key in keys.values():
        total = sum(
            mean_probability(context_key, word_key) for word_key in keys.values()
        )
        assert total == pytest.approx(1, abs=1e-5)
    eval_texts = ["the green apple", "apple green the", "the unknown leaf"]
    sequences = [
        [keys[word] for word in ["", *text.split(), ""]] for text in eval_texts
    ]
    expected = [
        sum(map(math.log10, map(mean_probability, seq, seq[1:]))) for seq in sequences
    ]
    scored_df = score_texts(
        texts.make_text_df(spark, list(enumerate(eval_texts))), model
    )
    assert_same_rows(
        collect_sorted_rows(scored_df, "doc_id", "score"), enumerate(expected)
    )
    assert expected[0] > expected[1]


def test_scores_are_independent_of_fan_out_and_partitioning(spark, model):
    documents_df = texts.make_text_df(
        spark, [(n, f"the the red {texts.generate_text(n, n)}") for n in range(30)]
    )
    low_fan_out_model = replace(
        model,
        totals=replace(model.totals, settings=replace(SMALL_MODEL_SETTINGS, fan_out=2)),
    )
    expected = collect_sorted_rows(score_texts(documents_df, model))
    assert (
        collect_sorted_rows(score_texts(documents_df.coalesce(1), low_fan_out_model))
        == expected
    )


def test_frequent_words_are_not_shuffled_as_full_hashes(spark, monkeypatch):
    documents_df = texts.make_text_df(
        spark, [(n, texts.generate_text(n, 2000)) for n in range(60)]
    )
    fitted_model = fit_language_model(documents_df, SMALL_MODEL_SETTINGS)
    shuffle_size_dfs = []
    original_deliver = shards.ShardRouter.deliver

    def spy_deliver(router, blocks_df):
        shuffle_size_dfs.append(blocks_df.selectExpr("sum(length(block))"))
        return original_deliver(router, blocks_df)

    monkeypatch.setattr(shards.ShardRouter, "deliver", spy_deliver)
    score_texts(documents_df, fitted_model)
    assert shuffle_size_dfs[0].first()[0] < 6 * 60 * 2000


def test_codebook_does_not_change_scores(spark):
    documents_df = texts.make_text_df(
        spark, [(n, f"the red the {texts.generate_text(n, n)}") for n in range(30)]
    )

    def fit_and_score(codebook_size: int) -> list[tuple]:
        settings = replace(SMALL_MODEL_SETTINGS, coded_words=codebook_size)
        fitted_model = fit_language_model(documents_df.where("doc_id < 20"), settings)
        return collect_sorted_rows(score_texts(documents_df, fitted_model))

    assert fit_and_score(0) == fit_and_score(20)


def test_fits_and_scores_edge_case_rows(odd):
    rows, expected = texts.odd_documents(), {}
    for doc_id, *metrics in by_hand.compute_unigram_scores(
        [text for _, text in rows], rows
    ):
        expected[doc_id] = expected.get(doc_id, 0) + np.array(metrics)
    scored_rows = collect_sorted_rows(
        score_texts(odd, fit_language_model(odd, SMALL_MODEL_SETTINGS))
    )
    assert_same_rows(
        [row[:4] for row in scored_rows],
        [(i, *n.tolist()) for i, n in expected.items()],
    )
    assert all(
        -math.inf < score < 0 and perplexity > 1
        for *_, score, perplexity in scored_rows
    )


def test_model_fitted_on_empty_corpus_assigns_probability_one(spark):
    documents_df = texts.make_text_df(spark, [(1, "some words"), (2, None)])
    scored_df = score_texts(
        documents_df,
        fit_language_model(documents_df.where("doc_id < 0"), SMALL_MODEL_SETTINGS),
    )
    assert_same_rows(
        collect_sorted_rows(scored_df),
        [(1, 3, 0, 0.0, 0.0, 1.0), (2, 1, 0, 0.0, 0.0, 1.0)],
    )
