"""Document quality scoring with attention-based multiple-instance learning (Ilse et al., ICML 2018).

A document is a bag of passages, and only the bag is labelled. Each passage is encoded, gated
attention learns to weight the passages, and their weighted sum is scored. A single low-quality
passage can therefore affect the score instead of being averaged out over a long text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from acervo.llm.arrays import sizes_to_offsets, sizes_to_row_indices, concat_ranges
from acervo.llm.corpus import map_text_batches, text_slices, select_text_columns
from acervo.llm.training import (
    Adam,
    LabelledSample,
    SampleLimits,
    Weights,
    collect_labelled_sample,
    minibatches,
    sigmoid,
)
from acervo.llm.words import tokenize_whitespace

PASSAGE_WORDS = 32
_WORD_BUCKETS = 32
_BYTE_GROUPS = [
    b" \t\n\v\f\r",
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"|/\\<>[]{}=_",
    b"#$%&*+@^`~",
    bytes(range(128, 256)),
    bytes(range(256)),
]
_GROUP_OF_BYTE = np.argmax(
    [[byte in group for group in _BYTE_GROUPS] for byte in range(256)], 1
)
_N_FEATURES = len(_BYTE_GROUPS) + 4 + _WORD_BUCKETS


@dataclass(frozen=True)
class Bags:
    """Passage `features`, one row per passage. Bag `i` has `sizes[i]` passages, at least one."""

    features: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Bags":
        """Split each text evenly into passages of up to `PASSAGE_WORDS` words and extract features.

        The features are character class frequencies, length, repetition and a hashed bag of
        words. A text without words yields one passage with all-zero features.
        """
        words = tokenize_whitespace(texts)
        sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
        text_ids = sizes_to_row_indices(words.counts)
        n_passages = sizes.sum()
        local_passage_ids = (
            concat_ranges(0, words.counts) * sizes[text_ids] // words.counts[text_ids]
        )
        passage_ids = sizes_to_offsets(sizes)[text_ids] + local_passage_ids

        def compute_frequencies(
            passages: np.ndarray, bins: np.ndarray, n_bins: int
        ) -> np.ndarray:
            counts = np.bincount(
                passages * n_bins + bins, minlength=n_passages * n_bins
            ).reshape(n_passages, n_bins)
            return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

        byte_groups = _GROUP_OF_BYTE.take(
            words.data.take(concat_ranges(words.starts, words.sizes))
        )
        char_freqs = compute_frequencies(
            np.repeat(passage_ids, words.sizes), byte_groups, len(_BYTE_GROUPS)
        )
        short_hashes = (words.hashes >> np.uint64(32)).view(np.int64)
        passage_word_keys = (passage_ids << 32) | short_hashes
        n_words = np.bincount(passage_ids, minlength=n_passages)

        def average_by_passage(values: np.ndarray) -> np.ndarray:
            return np.bincount(passage_ids, values, n_passages) / np.maximum(n_words, 1)

        columns = [
            np.sqrt(char_freqs),
            np.log1p(n_words) / 4,
            np.log1p(average_by_passage(words.sizes)) / 2,
            average_by_passage(np.diff(passage_word_keys, prepend=-1) == 0),
            average_by_passage(np.diff(np.sort(passage_word_keys), prepend=-1) == 0),
            compute_frequencies(
                passage_ids, short_hashes % _WORD_BUCKETS, _WORD_BUCKETS
            )
            / 4,
        ]
        return Bags(np.column_stack(columns).astype(np.float32), sizes)

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = self.sizes[indices]
        return Bags(
            self.features[concat_ranges(sizes_to_offsets(self.sizes)[indices], sizes)],
            sizes,
        )


class AttentionForwardPass:
    """Forward pass over a batch of bags, giving per-passage `attention` and per-bag `logits`."""

    def __init__(self, weights: Weights, bags: Bags):
        self._weights = weights
        self._features = bags.features
        self._bag = sizes_to_row_indices(bags.sizes)
        bag_starts = sizes_to_offsets(bags.sizes)[:-1]
        self._encoded = np.tanh(
            bags.features @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        scores = (self._content * self._gate) @ weights["attention"]
        scores = np.exp(scores - np.maximum.reduceat(scores, bag_starts)[self._bag])
        self.attention = scores / np.add.reduceat(scores, bag_starts)[self._bag]
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, bag_starts
        )
        self.logits = self._pooled @ weights["output"] + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> Weights:
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        d_passage_logits = d_logits[self._bag] * self.attention
        d_scores = d_passage_logits * (
            (encoded - self._pooled[self._bag]) @ weights["output"]
        )
        d_gated = np.outer(d_scores, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoded = (d_encoded + np.outer(d_passage_logits, weights["output"])) * (
            1 - encoded**2
        )
        return {
            "encoder": self._features.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_scores @ (content * gate),
            "output": d_logits @ self._pooled,
            "output_bias": d_logits.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    @staticmethod
    def train(
        sample: LabelledSample, hidden_size: int = 32, steps: int = 1000, seed: int = 0
    ) -> "QualityModel":
        rng = np.random.default_rng(seed)
        weights = {
            "encoder": rng.normal(0, 0.3, (_N_FEATURES, hidden_size)),
            "encoder_bias": np.zeros(hidden_size),
            "content": rng.normal(
                0, hidden_size**-0.5, (hidden_size, hidden_size // 2)
            ),
            "gate": rng.normal(0, hidden_size**-0.5, (hidden_size, hidden_size // 2)),
            "attention": rng.normal(0, 0.1, hidden_size // 2),
            "output": np.zeros(hidden_size),
            "output_bias": np.zeros(1),
        }
        weights = {name: values.astype(np.float32) for name, values in weights.items()}
        chunks = [
            Bags.of(sample.texts[rows])
            for rows in [slice(0), *text_slices(sample.texts)]
        ]
        bags = Bags(
            np.vstack([c.features for c in chunks]),
            np.hstack([c.sizes for c in chunks]),
        )
        optimiser = Adam(weights, rate=0.01)
        for indices in minibatches(rng, len(sample.labels), 64, steps):
            forward = AttentionForwardPass(weights, bags.take(indices))
            d_logits = (sigmoid(forward.logits) - sample.labels[indices]) / len(indices)
            optimiser.step(forward.gradients(d_logits.astype(np.float32)))
        weights["output_bias"] += sample.log_odds_shift
        return QualityModel(weights)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train on the texts of documents labelled 0 or 1 in `labels`, sampling up to `limits`.

    If there are no labelled documents, the model scores everything 0.5.
    """
    return QualityModel.train(
        collect_labelled_sample(documents, labels, label_column, limits)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score each row on its text alone: `doc_id, score, n_passages, key_passage, key_attention`.

    `score` is the probability of label 1. `key_passage` is the zero-based index of the first passage
    with the highest attention. A null or empty text counts as one empty passage. Duplicate rows and
    rows with a null `doc_id` are scored like any other. No shuffle is required.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        bags = Bags.of(batch["text"])
        forward = AttentionForwardPass(model.weights, bags)
        bag_starts = sizes_to_offsets(bags.sizes)[:-1]
        top_passages = np.lexsort(
            (-forward.attention, sizes_to_row_indices(bags.sizes))
        )[bag_starts]
        return {
            "doc_id": batch["doc_id"],
            "score": sigmoid(forward.logits.astype(np.float64)),
            "n_passages": bags.sizes,
            "key_passage": top_passages - bag_starts,
            "key_attention": forward.attention[top_passages].astype(np.float64),
        }

    schema = "doc_id long, score double, n_passages long, key_passage long, key_attention double"
    return map_text_batches(select_text_columns(documents), score_batch, schema)
