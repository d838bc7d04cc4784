"""Tests for the quality and toxicity classifiers: gradients, training, thresholds and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from acervo.llm import quality, toxicity
from acervo.llm.markers import find_markers, hash_word_features
from acervo.llm.training import LabelledSample, SampleLimits, collect_labelled_sample
from acervo.llm.words import tokenize_alphanumeric
from tests.llm import texts
from tests.support import assert_same_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
LOW_QUALITY_TEXT = " ".join(["$#%", "BUY!!", "|"] * 14)


def make_text_with_insertion(seed: int, n_words: int, insertion: str) -> str:
    words = texts.generate_text(seed, n_words).split()
    words.insert(seed * 7 % n_words, insertion)
    return " ".join(words)


def make_labelled_sample(insertions: list[str], insertion_label: int) -> LabelledSample:
    clean_texts = [texts.generate_text(seed, 20 + 3 * seed) for seed in range(60)]
    modified_texts = [
        make_text_with_insertion(
            seed, 3 * seed - 160, insertions[seed % len(insertions)]
        )
        for seed in range(60, 120)
    ]
    labels = np.repeat([1 - insertion_label, insertion_label], 60)
    return LabelledSample(pa.array(clean_texts + modified_texts), labels, 0.0)


@pytest.fixture(scope="module")
def quality_model():
    return quality.QualityModel.train(
        make_labelled_sample([LOW_QUALITY_TEXT], 0), steps=300
    )


@pytest.fixture(scope="module")
def toxicity_model():
    return toxicity.ToxicityModel.train(
        make_labelled_sample(texts.TOXIC_WORDS, 1), steps=150
    )


def numerical_gradient(objective, values: np.ndarray, index: tuple) -> float:
    """Return the central-difference derivative of `objective()` with respect to `values[index]`.

    `objective` must read `values`, which is perturbed in place and then restored.
    """
    values[index] += 1e-6
    f_plus = objective()
    values[index] -= 2e-6
    f_minus = objective()
    values[index] += 1e-6
    return (f_plus - f_minus) / 2e-6


def assert_gradients(objective, weights: dict, gradients: dict) -> None:
    for name, gradient in gradients.items():
        for index in map(tuple, np.argwhere(gradient)[::7][:8]):
            assert gradient[index] == pytest.approx(
                numerical_gradient(objective, weights[name], index), 1e-3, 1e-6
            )


def test_attention_gradients_match_finite_differences(quality_model):
    weights = {
        name: values.astype(float) for name, values in quality_model.weights.items()
    }
    bags = quality.Bags.of(
        pa.array(
            [
                texts.generate_text(1, 90),
                make_text_with_insertion(2, 70, LOW_QUALITY_TEXT),
                "",
            ]
        )
    )
    gradients = quality.AttentionForwardPass(weights, bags).gradients(np.ones(3))
    assert_gradients(
        lambda: quality.AttentionForwardPass(weights, bags).logits.sum(),
        weights,
        gradients,
    )


def test_convolution_gradients_match_finite_differences(toxicity_model):
    weights = {
        name: values.astype(float) for name, values in toxicity_model.weights.items()
    }
    embeddings = toxicity_model.embeddings.astype(float)
    hashed = toxicity.HashedTexts.of(
        pa.array(
            [texts.generate_text(1, 30), make_text_with_insertion(2, 30, "zlotch")]
        )
    )
    forward = toxicity.ConvolutionForwardPass(embeddings, weights, hashed)
    dense_gradients, buckets, d_vectors = forward.gradients(np.ones(2))
    d_embeddings = np.zeros_like(embeddings)
    for bucket_ids in buckets:
        np.add.at(d_embeddings, bucket_ids, d_vectors)
    d_embeddings[0] = 0
    assert_gradients(
        lambda: toxicity.ConvolutionForwardPass(
            embeddings, weights, hashed
        ).logits.sum(),
        weights | {"table": embeddings},
        dense_gradients | {"table": d_embeddings},
    )


def test_attention_detects_low_quality_passage_in_long_text(spark, quality_model):
    clean_text = texts.generate_text(500, 3200)
    rows = [(1, clean_text), (2, f"{clean_text} {LOW_QUALITY_TEXT} {LOW_QUALITY_TEXT}")]
    scored_rows = collect_sorted_rows(
        quality.score_quality(texts.make_text_df(spark, rows), quality_model)
    )
    (_, clean_score, *_), (_, noisy_score, n_passages, key_passage, _) = scored_rows
    assert clean_score > 0.7 and noisy_score < 0.3 and key_passage >= n_passages - 3


def test_detects_toxic_word_at_end_of_long_text(toxicity_model):
    clean_text = texts.generate_text(500, 3000)
    scores = toxicity_model.score(
        pa.array([clean_text, f"{clean_text} “Gromble!”", "", "ZLOTCH"])
    )
    assert (scores >= 0.3).tolist() == [False, True, False, True]


@pytest.mark.parametrize("positions", [1, 2, 7, 1000])
def test_chunked_scoring_matches_single_pass(toxicity_model, monkeypatch, positions):
    monkeypatch.setattr(toxicity, "_POSITIONS_AT_ONCE", positions)
    embeddings = np.random.default_rng(0).normal(
        0, 0.3, toxicity_model.embeddings.shape
    )
    model = toxicity.ToxicityModel(embeddings, toxicity_model.weights)
    batch = pa.array([texts.generate_text(n, n * 7 % 23) for n in range(12)])
    single_pass = toxicity.ConvolutionForwardPass(
        embeddings, model.weights, toxicity.HashedTexts.of(batch)
    )
    assert model.score(batch) == pytest.approx(toxicity.sigmoid(single_pass.logits))


def get_marker_flags(sample: LabelledSample, words: str) -> list[bool]:
    features = hash_word_features(tokenize_alphanumeric(pa.array([words])))
    return np.isin(features, *find_markers(sample, [64])).any(axis=0).tolist()


def test_rare_word_is_marker_only_if_it_occurs_without_known_toxic_words():
    insertions = ["gromble"] * 36 + ["gromble teapot"] * 4 + ["zlotch"] * 4 + [""] * 200
    sample_texts = pa.array(
        [
            make_text_with_insertion(seed, 100, insertion)
            for seed, insertion in enumerate(insertions)
        ]
    )
    sample = LabelledSample(
        sample_texts, np.array([int(bool(insertion)) for insertion in insertions]), 0.0
    )
    assert get_marker_flags(sample, "gromble teapot zlotch") == [True, False, True]


def test_marker_generalizes_to_unseen_suffixes_but_not_to_non_toxic_stem():
    insertions = [f"snarf{suffix}" for suffix in texts.SYLLABLES] + ["snarf"] * 40
    sample_texts = pa.array(
        [
            make_text_with_insertion(seed, 50, insertion)
            for seed, insertion in enumerate(insertions)
        ]
    )
    sample = LabelledSample(
        sample_texts,
        np.array([int(insertion != "snarf") for insertion in insertions]),
        0.0,
    )
    assert get_marker_flags(sample, "snarfwit snarf") == [True, False]


def test_near_duplicates_of_toxic_text_do_not_create_false_markers():
    sample = make_labelled_sample(texts.TOXIC_WORDS, 1)
    base_text = texts.generate_text(700, 200)
    near_duplicates = [
        f"{texts.edited(base_text, seed, 2)} teapot gromble" for seed in range(100)
    ]
    sample_texts = pa.array(sample.texts.to_pylist() + near_duplicates)
    sample_with_duplicates = LabelledSample(
        sample_texts, np.append(sample.labels, [1] * 100), 0.0
    )
    assert get_marker_flags(sample_with_duplicates, "gromble teapot") == [True, False]


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [1, 1, 1]])
def test_markers_require_both_classes(labels):
    sample_texts = pa.array(["gromble"] * len(labels), pa.string())
    assert (
        len(*find_markers(LabelledSample(sample_texts, np.array(labels), 0.0), [64]))
        == 0
    )


def test_toxicity_false_positive_rate_stays_low_with_label_noise():
    sample = make_labelled_sample(texts.TOXIC_WORDS, 1)
    sample.labels[:60:20] = 1
    unseen_texts = pa.array(
        [texts.generate_text(seed, 300) for seed in range(1000, 1200)]
    )
    assert (
        toxicity.ToxicityModel.train(sample).score(unseen_texts) >= 0.3
    ).mean() <= 0.01


def test_edge_case_scores_depend_only_on_row_text(odd, quality_model, toxicity_model):
    def predict_quality(batch):
        logits = quality.AttentionForwardPass(
            quality_model.weights, quality.Bags.of(batch)
        ).logits
        return quality.sigmoid(logits.astype(float))

    for scored_df, score_fn in [
        (quality.score_quality(odd, quality_model), predict_quality),
        (toxicity.score_toxicity(odd, toxicity_model), toxicity_model.score),
    ]:
        expected = [
            (doc_id, float(score_fn(pa.array([text or ""]))[0]))
            for doc_id, text in texts.odd_documents()
        ]
        assert all(0 <= score <= 1 for _, score in expected)
        assert_same_rows(collect_sorted_rows(scored_df, "doc_id", "score"), expected)


def test_no_valid_labels_keeps_all_documents_and_gives_neutral_quality(spark, odd):
    labels_df = spark.createDataFrame(
        [(0, None, None), (None, 1, 1), (1, 7, 7), (999, 1, 1)], LABELS_SCHEMA
    )
    assert collect_sorted_rows(
        toxicity.remove_toxic(odd, labels_df)
    ) == collect_sorted_rows(odd)
    scored_df = quality.score_quality(odd, quality.fit_quality_model(odd, labels_df))
    assert set(collect_sorted_rows(scored_df, "score")) == {(0.5,)}


def test_sample_respects_limits_without_truncating_texts(spark):
    documents_df = texts.make_text_df(
        spark, [(n, "x" * (10 + 90 * (n % 2))) for n in range(100)] * 2
    )
    labels_df = spark.createDataFrame(
        [(n, None, n % 2) for n in range(100)] * 2, LABELS_SCHEMA
    )
    sample = collect_labelled_sample(
        documents_df, labels_df, "toxic", SampleLimits(20, bytes_per_label=550)
    )
    lengths = sorted(len(text) for text in sample.texts.to_pylist())
    assert lengths == [10] * 20 + [100] * 5 and sample.labels.sum() == 5
    assert sample.log_odds_shift == pytest.approx(np.log(21 / 6))


def test_calibrates_thresholds_per_language(spark):
    score_ranges = {
        "high": (0.555, 0.8),
        "low": (0.02, 0.105),
        "wide": (0.1, 0.9),
        None: (0.6, 0.7),
    }
    rows = [
        (lang, pair[n % 2], n % 2)
        for lang, pair in score_ranges.items()
        for n in range(20)
    ]
    rows += [("rare", 0.6, 0), ("rare", 0.9, 1)]
    schema = "doc_id long, lang string, score double, toxic int"
    scored_df = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], schema)
    thresholds_df = toxicity.calibrate_thresholds(scored_df.drop("toxic"), scored_df)
    assert collect_sorted_rows(thresholds_df) == [
        ("high", 0.56),
        ("low", 0.1),
        ("wide", 0.3),
    ]


def test_removes_unlabelled_toxic_documents_and_keeps_clean_ones(spark):
    sample = make_labelled_sample(texts.TOXIC_WORDS, 1)
    documents_df = texts.make_text_df(spark, list(enumerate(sample.texts.to_pylist())))
    labels = [(n, None, int(label)) for n, label in enumerate(sample.labels) if n % 4]
    documents_df = documents_df.withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 1, "xx")
    )
    filtered_df = toxicity.remove_toxic(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents_df.where("doc_id < 60")
    )
