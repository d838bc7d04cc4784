"""Tests for saving and reloading models and for training on minimal data."""

import numpy as np
import pytest

from acervo.learning.corpus_encoder import CorpusEncoder
from acervo.learning.projection import Projection
from acervo.learning.text_classifier import TextClassifier
from acervo.operators.tickets import read_tickets
from acervo.plans import training
from acervo.schemas import TICKET_FILES, TICKET_SNAPSHOTS
from acervo.storage.scratch import stage
from tests import awkward
from tests.support import assert_same_rows, collect_sorted_rows

EXAMPLES_SCHEMA = "text string, label string, split string"


def test_classifier_fits_on_train_split_only_and_reloads(spark, tmp_path):
    rows = [("lei decreto", "law", "train"), ("tela menu", "system", "train")] * 3
    rows += [("decreto", "law", "test")] + [("lei", "system", "test")] * 9
    examples_df = spark.createDataFrame(rows, EXAMPLES_SCHEMA)
    result = training.train_text_classifier(examples_df, tmp_path)
    assert result.report == {
        "test_rows": 10,
        "accuracy": 0.1,
        "mean_recall": 0.5,
        "roc_area": 0.5,
    }
    predictions_df = TextClassifier.load(spark, tmp_path).predict(examples_df)
    assert collect_sorted_rows(
        predictions_df, "text", "predicted"
    ) == collect_sorted_rows(result.rows, "text", "predicted")


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], (None, 0.5)), (["b"], ("b", 0.0)), (["a", "b"], ("a", 0.5))],
)
def test_classifier_handles_degenerate_training_data(spark, tmp_path, labels, expected):
    rows = [("...", label, "train") for label in labels] + [
        ("text", None, "unlabelled")
    ]
    result = training.train_text_classifier(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA), tmp_path, "a"
    )
    assert_same_rows(
        collect_sorted_rows(result.rows, "predicted", "probability"),
        [expected] * len(rows),
    )


def test_reloaded_encoder_matches_questions_to_answers_without_shared_tokens(
    spark, tmp_path
):
    rows = [(f"question{n}", f"answer{n}", "train") for n in range(4)] * 3
    pairs_df = spark.createDataFrame(
        rows, "question string, answer string, split string"
    )
    training.train_corpus_encoder(pairs_df, tmp_path, width=4)
    encoder = CorpusEncoder.load(spark, tmp_path)
    questions, answers, _ = zip(*rows[:4])
    assert np.allclose(
        encoder.encode(questions) @ encoder.encode(answers).T, np.eye(4), atol=1e-4
    )


def test_reloaded_projection_returns_same_coordinates(spark, tmp_path):
    points_df = spark.createDataFrame(
        [(awkward.vector(n, 6),) for n in range(20)], "vector array<float>"
    )
    result = training.train_projection(points_df, tmp_path, width=6, n_axes=2)
    projection = Projection.load(spark, tmp_path)
    assert np.allclose(projection.axes @ projection.axes.T, np.eye(2))
    assert_same_rows(
        collect_sorted_rows(points_df.withColumn("r", projection.apply("vector"))),
        collect_sorted_rows(result.rows),
    )


def test_classifier_does_not_truncate_labels_or_vocabulary(spark):
    text_expr = "concat('common word', id % 1100)"
    examples_df = spark.range(3300).selectExpr(
        f"{text_expr} AS text", "string(id % 1100) AS label"
    )
    classifier = TextClassifier.fit(examples_df, n_buckets=1 << 13)
    assert len(classifier.labels) == 1100
    assert (
        classifier.predict(examples_df).where("predicted = label").count() >= 0.9 * 3300
    )
    with pytest.raises(ValueError, match="room for 1024 labels"):
        TextClassifier.fit(examples_df, n_buckets=1 << 17)


def test_encoder_retains_rare_tokens_in_large_vocabulary(spark):
    common_texts = [" ".join(f"w{n}x{k}" for k in range(400)) for n in range(100)] * 3
    rows = [(text, "answer") for text in common_texts] + [
        (f"rare{n}",) * 2 for n in range(5)
    ] * 2
    pairs_df = stage(
        spark.createDataFrame(rows, "question string, answer string"), "pairs"
    ).rows
    vectors = CorpusEncoder.fit(pairs_df, width=16).encode(
        [f"rare{n}" for n in range(5)]
    )
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    assert np.abs(vectors @ vectors.T - np.eye(5)).max() < 0.8
