"""Toxicity classification using a CNN over hashed word embeddings (Kim, EMNLP 2014).

Filters of several widths are convolved over the full text and max-pooled, so a single insult has
the same effect regardless of text length.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.llm.arrays import sizes_to_offsets, sizes_to_row_indices, concat_ranges
from acervo.llm.corpus import (
    map_text_batches,
    stage_with_shuffle_cleanup,
    select_text_columns,
    exclude_documents,
)
from acervo.llm.markers import FEATURE_BITS, find_markers, hash_word_features
from acervo.llm.training import (
    DEFAULT_THRESHOLD,
    Adam,
    LabelledSample,
    SampleLimits,
    Weights,
    collect_labelled_sample,
    minibatches,
    sigmoid,
    get_valid_labels,
)
from acervo.llm.words import tokenize_alphanumeric
from acervo.operators.relational import skew_safe_join

FILTER_WIDTHS = (1, 2, 3)
# Factors by which strong and weak markers, respectively, raise the odds that a text is toxic.
MARKER_LIFTS = (64, 4)
_BUCKET_BITS = FEATURE_BITS // 2
# Padding positions between texts, so that no filter spans two texts. Padding uses bucket 0.
_PADDING = max(FILTER_WIDTHS) - 1
_BATCH_TEXTS = 32
_POSITIONS_AT_ONCE = 1 << 13
_SLICE_BYTES = 1 << 17
_MARKER_VALUE = 2.0
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class HashedTexts:
    """Embedding `buckets`, one column per position. Text `i` spans `sizes[i]`, including padding.

    A word's embedding is summed over the full word and its prefixes, which generalise to unseen
    suffixes. Each feature has two buckets, limiting the impact of a hash collision with an insult.
    """

    buckets: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "HashedTexts":
        words = tokenize_alphanumeric(texts)
        features = hash_word_features(words)
        sizes = words.counts + _PADDING
        buckets = np.zeros((2 * len(features), sizes.sum()), np.int32)
        positions = concat_ranges(sizes_to_offsets(sizes)[:-1], words.counts)
        for feature_index, hashes in enumerate(features):
            buckets[feature_index :: len(features), positions] = _features_to_buckets(
                hashes[None]
            )
        return HashedTexts(buckets, sizes)


class ConvolutionForwardPass:
    """Forward-pass activations for a batch of texts. `logits` has one value per text."""

    def __init__(self, embeddings: np.ndarray, weights: Weights, texts: HashedTexts):
        self._weights, self._texts = weights, texts
        n_positions = texts.buckets.shape[1]
        dim = embeddings.shape[1]
        vectors = np.zeros((n_positions + _PADDING, dim), embeddings.dtype)
        for buckets in texts.buckets:
            vectors[:n_positions] += embeddings.take(buckets, axis=0)
        self._windows = np.hstack(
            [vectors[offset : offset + n_positions] for offset in range(_PADDING + 1)]
        )
        self._responses = weights["filters"] @ self._windows.T
        self._bounds = sizes_to_offsets(texts.sizes)
        max_responses = np.maximum.reduceat(self._responses, self._bounds[:-1], axis=1)
        self.pooled = np.maximum(max_responses.T + weights["filter_bias"], 0)
        self.logits = self.pooled @ weights["output"] + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Return dense weight gradients, the embedding buckets used, and a gradient per lookup."""
        filters = self._weights["filters"]
        offsets = self._bounds
        max_positions = np.array(
            [
                start + self._responses[:, start:end].argmax(1)
                for start, end in pairwise(offsets)
            ]
        )
        d_pooled = np.outer(d_logits, self._weights["output"]) * (self.pooled > 0)
        d_weights = {
            "filters": np.einsum("tf,tfw->fw", d_pooled, self._windows[max_positions])
            * _build_filter_mask(filters),
            "filter_bias": d_pooled.sum(axis=0),
            "output": d_logits @ self.pooled,
            "output_bias": d_logits.sum(keepdims=True),
        }
        positions = (max_positions[:, :, None] + np.arange(_PADDING + 1)).ravel()
        d_vectors = (d_pooled[:, :, None] * filters).reshape(len(positions), -1)
        return (
            d_weights,
            self._texts.buckets.take(positions, axis=1, mode="clip"),
            d_vectors,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with a fixed size (16 MB by default), independent of the vocabulary."""

    embeddings: np.ndarray
    weights: Weights

    @staticmethod
    def train(
        sample: LabelledSample,
        dim: int = 8,
        filters_per_width: int = 6,
        steps: int = 300,
        embedding_rate: float = 0.15,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Fit all weights by backpropagation.

        Max pooling propagates a gradient to one position per filter, so a randomly initialised
        model is slow to find a few insults among thousands of words. The first embedding dimensions
        are therefore initialised high for strong and weak markers of label 1. Most filters
        initially read one of these, with a bias that cancels a collision with only one of a
        marker's two buckets.

        `embedding_rate` is divided by the number of epochs. A small sample runs for many epochs,
        and the model would otherwise overfit by memorising its rare words.
        """
        rng = np.random.default_rng(seed)
        marker_tiers = find_markers(sample, MARKER_LIFTS)
        embeddings = rng.standard_normal((1 << _BUCKET_BITS, dim), np.float32)
        embeddings *= 0.001
        for tier, markers in enumerate(marker_tiers):
            embeddings[_features_to_buckets(markers), tier] = _MARKER_VALUE
        n_filters = filters_per_width * len(FILTER_WIDTHS)
        filters = rng.normal(0, 0.1, (n_filters, _PADDING + 1, dim))
        n_tiers = len(MARKER_LIFTS)
        tier_mask = np.arange(n_filters)[:, None] % (n_tiers + 1) == np.arange(n_tiers)
        filters[:, :, :n_tiers] = 0
        filters[:, 0, :n_tiers] = tier_mask
        filters = filters.reshape(n_filters, -1)
        is_marker_filter = tier_mask.any(axis=1)
        weights = {
            "filters": filters * _build_filter_mask(filters),
            "filter_bias": -_MARKER_VALUE * is_marker_filter,
            "output": np.where(is_marker_filter, 0.2, 0.1) * sample.labels.any(),
            "output_bias": np.array([-3.0]),
        }
        weights = {name: values.astype(np.float32) for name, values in weights.items()}
        optimiser = Adam(weights, rate=0.01)
        embeddings[0] = 0
        embedding_rate /= max(steps * _BATCH_TEXTS / max(len(sample.labels), 1), 1)
        for batch_indices in minibatches(rng, len(sample.labels), _BATCH_TEXTS, steps):
            forward = ConvolutionForwardPass(
                embeddings, weights, HashedTexts.of(sample.texts.take(batch_indices))
            )
            d_logits = (sigmoid(forward.logits) - sample.labels[batch_indices]) / len(
                batch_indices
            )
            d_weights, buckets, d_vectors = forward.gradients(
                d_logits.astype(np.float32)
            )
            optimiser.step(d_weights)
            for bucket_ids in buckets:
                np.subtract.at(embeddings, bucket_ids, embedding_rate * d_vectors)
            embeddings[0] = 0
        weights["output_bias"] += sample.log_odds_shift
        return ToxicityModel(embeddings, weights)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score each text, running the convolution in bounded chunks regardless of text length."""
        hashed = HashedTexts.of(texts)
        weights = self.weights
        row_indices = sizes_to_row_indices(hashed.sizes)
        pooled = np.zeros((len(texts), len(weights["output"])))
        for start in range(0, len(row_indices), _POSITIONS_AT_ONCE):
            chunk_rows, sizes = np.unique(
                row_indices[start : start + _POSITIONS_AT_ONCE], return_counts=True
            )
            buckets = hashed.buckets[:, start : start + _POSITIONS_AT_ONCE + _PADDING]
            # The last windows overlap the next chunk. Treat the overlap as an extra, ignored text.
            sizes = np.trim_zeros(np.append(sizes, buckets.shape[1] - sizes.sum()))
            chunk_pooled = ConvolutionForwardPass(
                self.embeddings, weights, HashedTexts(buckets, sizes)
            ).pooled
            pooled[chunk_rows] = np.maximum(
                pooled[chunk_rows], chunk_pooled[: len(chunk_rows)]
            )
        return sigmoid(pooled @ weights["output"] + weights["output_bias"])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train a model on a sample of the documents labelled 0 or 1, capped by `limits`.

    A model trained without toxic examples classifies nothing as toxic.
    """
    return ToxicityModel.train(
        collect_labelled_sample(documents, labels, label_column, limits)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id, lang, score` for every row. The score depends only on the text.

    Null or empty text is scored as having no words. Duplicates and rows with a null `doc_id` are
    scored normally. `lang` is passed through, or set to null if the column is missing.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        scores = broadcast_model.value.score(batch["text"])
        return {"doc_id": batch["doc_id"], "lang": batch["lang"], "score": scores}

    lang = F.col("lang") if "lang" in documents.columns else F.lit(None)
    texts = select_text_columns(documents, lang.cast("string").alias("lang"))
    return map_text_batches(
        texts, score_batch, "doc_id long, lang string, score double", _SLICE_BYTES
    )


def calibrate_thresholds(
    scores: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    min_examples: int = 10,
) -> DataFrame:
    """Return `lang, threshold`, maximising F1 on each language's labelled rows in steps of 0.01.

    Ties go to the threshold closest to the default. Languages with fewer than `min_examples` of
    either label are omitted.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    labelled_scores = scores.where(F.col("lang").isNotNull()).join(
        get_valid_labels(labels, label_column), "doc_id"
    )
    aggregations = F.sum("label").alias("toxic"), F.count("*").alias("n")
    histogram = labelled_scores.groupBy("lang", score_bin).agg(*aggregations)
    cutoffs = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1))).alias("cut")
    is_rejected = (F.col("step") >= F.col("cut")).cast("long")
    n_toxic, n_total = F.col("toxic"), F.col("n")
    metrics = (
        histogram.select("*", cutoffs)
        .groupBy("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.try_divide(
                2 * F.sum(is_rejected * n_toxic), F.sum(is_rejected * n_total + n_toxic)
            ).alias("f1"),
            F.least(F.sum(n_toxic), F.sum(n_total - n_toxic)).alias("examples"),
        )
        .where(F.col("examples") >= min_examples)
    )
    ranking_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    return metrics.groupBy("lang").agg(
        F.max_by("threshold", ranking_key).alias("threshold")
    )


def flag_toxic(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    limits: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Fit, score and calibrate, returning `doc_id, lang, score, threshold, rejected` for every row.

    Rows whose language is null or has too few labels use the default threshold.
    """
    model = fit_toxicity_model(documents, labels, label_column, limits)
    scores = stage_with_shuffle_cleanup(
        score_toxicity(documents, model), "toxicity"
    ).rows
    thresholds = stage_with_shuffle_cleanup(
        calibrate_thresholds(scores, labels, label_column), "thresholds"
    ).rows
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return skew_safe_join(scores, thresholds, "lang").select(
        *scores.columns,
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def remove_toxic(
    documents: DataFrame, labels: DataFrame, label_column: str = "toxic"
) -> DataFrame:
    """Drop rejected rows and any rows that share their `doc_id`, preserving all columns."""
    rejected_ids = (
        flag_toxic(documents, labels, label_column).where("rejected").select("doc_id")
    )
    return exclude_documents(
        documents, stage_with_shuffle_cleanup(rejected_ids, "rejected").rows
    )


def _build_filter_mask(filters: np.ndarray) -> np.ndarray:
    """Return a mask of each filter's active weights. All widths share one zero-padded matrix."""
    widths = np.repeat(FILTER_WIDTHS, len(filters) // len(FILTER_WIDTHS))
    return (
        np.arange(filters.shape[1]) * (_PADDING + 1) // filters.shape[1]
        < widths[:, None]
    )


def _features_to_buckets(features: np.ndarray) -> np.ndarray:
    """Return bucket ids from the features' high bits, then low bits, reserving 0 for padding."""
    halves = [features >> _BUCKET_BITS, features & ((1 << _BUCKET_BITS) - 1)]
    return np.maximum(np.concatenate(halves, dtype=np.int32), 1)
