"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.llm.corpus import stage_with_shuffle_cleanup, select_text_columns

DEFAULT_THRESHOLD = 0.3

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Per-label size limits for a classifier's training sample. Texts are never truncated."""

    rows_per_label: int = 4000
    bytes_per_label: int = 12 << 20


@dataclass(frozen=True)
class LabelledSample:
    """Full texts with 0/1 labels. `log_odds_shift` corrects for stratified sampling by label."""

    texts: pa.Array
    labels: np.ndarray
    log_odds_shift: float


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, by CRC-32 of its string. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one `doc_id, label` row per id, keeping only 0/1 labels. Conflicts resolve to 1."""
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_column).cast("int").alias("label")
    )
    valid_labels = typed_labels.where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, label_column: str, limits: SampleLimits
) -> LabelledSample:
    """Collect a deterministic sample, taking each label's documents in hash order up to `limits`.

    Candidates are selected by id alone, so the text of other documents is never shuffled.
    """
    texts = select_text_columns(documents)
    matched_labels = get_valid_labels(labels, label_column).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    staged_labels = stage_with_shuffle_cleanup(
        matched_labels, "labels", positive=F.count_if(F.col("label") == 1)
    )
    sort_key = F.xxhash64("doc_id")
    negatives, positives = (
        staged_labels.rows.where(F.col("label") == label)
        .orderBy(sort_key)
        .limit(limits.rows_per_label)
        for label in (0, 1)
    )
    candidates = stage_with_shuffle_cleanup(
        texts.join(F.broadcast(negatives.union(positives)), "doc_id").distinct(),
        "sample",
    )
    sizes = candidates.rows.groupBy("label", "doc_id").agg(
        F.sum(F.octet_length("text")).alias("size")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("label").orderBy(sort_key))
    within_limit = F.col("size") <= limits.bytes_per_label
    selected_ids = (
        sizes.where(within_limit)
        .withColumn("size", cumulative_size)
        .where(within_limit)
    )
    sample = candidates.rows.join(
        F.broadcast(selected_ids), "doc_id", "left_semi"
    ).toArrow()
    candidates.release()

    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    sample_labels = sample["label"].to_numpy()
    prior_log_odds = _log_odds(staged_labels.metrics["positive"], staged_labels.count)
    log_odds_shift = prior_log_odds - _log_odds(sample_labels.sum(), len(sample))
    return LabelledSample(
        sample["text"].combine_chunks(), sample_labels, log_odds_shift
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minibatches(
    rng: np.random.Generator, n_rows: int, batch_size: int, steps: int
) -> Iterator:
    """Yield random row indices for each training step, or nothing if there are no rows."""
    for _ in range(steps if n_rows else 0):
        yield rng.choice(n_rows, min(batch_size, n_rows), replace=False)


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). Updates weights in place."""

    def __init__(self, weights: Weights, rate: float, weight_decay: float = 0.01):
        self._weights = weights
        self._rate = rate
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            update = first_moment / (1 - 0.9**self._steps) / denominator
            self._weights[name] -= self._rate * (
                update + self._decay * self._weights[name]
            )


def _log_odds(n_positive: int, n_total: int) -> float:
    return float(np.log((n_positive + 1) / (n_total - n_positive + 1)))
