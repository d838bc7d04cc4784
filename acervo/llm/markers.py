"""Selects markers: a small set of words and prefixes that predict label 1 in a labelled sample.

A sample has far more rare words than texts, so many occur only in positive texts by chance. Markers
are therefore selected greedily, and evidence explained by one is not credited to another.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from acervo.llm.arrays import (
    find,
    mix64,
    sliding_uint64_view,
    sizes_to_offsets,
    sizes_to_row_indices,
)
from acervo.llm.corpus import text_slices
from acervo.llm.shards import sum_by_key
from acervo.llm.training import LabelledSample
from acervo.llm.words import WordSpans, tokenize_alphanumeric

FEATURE_BITS = 38
STEM_BYTES = (4, 5, 6, 7, 8)
_TEXT_BITS = 63 - FEATURE_BITS
_SLICE_BYTES = 1 << 18
_MIN_HASHES, _SHINGLE_WORDS = 4, 5
# Expected false positives allowed when testing on all texts and on uncovered texts, respectively.
_MAX_EXPECTED_FALSE_MARKERS = 0.01
_CHANCE_REASONS = 8


def hash_word_features(words: WordSpans) -> np.ndarray:
    """Return a column of hashes per word: one for the whole word and one per prefix length.

    A prefix hashes differently from the identically spelled word, which may well be harmless.
    """
    first_bytes = sliding_uint64_view(words.data)[words.starts]
    hashes = [words.hashes]
    for size in STEM_BYTES:
        stems = np.where(
            words.sizes > size, first_bytes << np.uint64(64 - 8 * size), words.hashes
        )
        hashes.append(mix64(stems + np.uint64(size)))
    return (np.stack(hashes) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def find_markers(sample: LabelledSample, lifts: Sequence[float]) -> list[np.ndarray]:
    """For each lift, select features that raise the odds of label 1 by at least that factor.

    Features come from `hash_word_features`. Lift does not depend on class balance. No markers are
    returned unless both labels are present.
    """
    is_first = _is_first_occurrence(sample)
    positive, negative = (
        sample.texts.filter(is_first & (sample.labels == label)) for label in (1, 0)
    )
    features, pos_counts = _count_document_frequencies(positive)
    neg_features, all_neg_counts = _count_document_frequencies(negative)
    neg_counts = np.append(all_neg_counts, 0)[find(neg_features, features)]
    # Long texts contain more features by chance, so the base rate counts features, not texts.
    odds = pos_counts.sum() / max(all_neg_counts.sum(), 1)
    n_tests = np.count_nonzero(pos_counts > 1) + np.count_nonzero(all_neg_counts > 1)
    is_candidate = _meets_odds_threshold(pos_counts, neg_counts, min(lifts) * odds) & (
        len(neg_features) > 0
    )
    features, neg_counts = features[is_candidate], neg_counts[is_candidate]
    candidates = _MarkerCandidates(
        *_find_feature_occurrences(positive, features),
        neg_counts,
        len(positive),
        odds,
        n_tests
    )
    return [features[candidates.choose(lift, max(lifts))] for lift in lifts]


@dataclass(frozen=True)
class _MarkerCandidates:
    """Candidate features' occurrences in positive texts and document frequencies in negative ones."""

    uses: np.ndarray
    text: np.ndarray
    in_negative: np.ndarray
    n_positive: int
    odds: float
    n_tried: int

    def choose(self, min_lift: float, strict_lift: float) -> list[int]:
        """Greedily select features that reach `min_lift` and cover previously uncovered texts.

        This finds markers even for a language with few examples. A feature that covers no new
        texts must reach `strict_lift` and pass a much stricter significance test.
        """
        occurrences = self.uses
        text_idx = self.text
        n_features = len(self.in_negative)
        uncovered = np.ones(self.n_positive, bool)
        selected = []
        while len(text_idx):
            pair_features, pair_texts = _distinct_pairs(occurrences, text_idx)
            overall_llr = self._surprise(
                np.bincount(pair_features, minlength=n_features), self.odds, strict_lift
            )
            uncovered_counts = np.bincount(
                pair_features, uncovered[pair_texts], n_features
            )
            uncovered_llr = self._surprise(
                uncovered_counts, self.odds * uncovered.mean(), min_lift
            )
            scores = np.maximum(
                overall_llr + np.log(_MAX_EXPECTED_FALSE_MARKERS),
                uncovered_llr + np.log(_CHANCE_REASONS),
            )
            # Break ties by word count: the feature that matches the most words generalizes best.
            best = np.lexsort(
                (
                    np.bincount(occurrences[occurrences >= 0], minlength=n_features),
                    scores,
                )
            )[-1]
            if scores[best] <= np.log(self.n_tried + _CHANCE_REASONS):
                break
            selected.append(best)
            matched = (occurrences == best).any(axis=0)
            uncovered[text_idx[matched]] = False
            occurrences = occurrences[:, ~matched]
            text_idx = text_idx[~matched]
        return selected

    def _surprise(
        self, pos_counts: np.ndarray, odds: float, min_lift: float
    ) -> np.ndarray:
        """Return each feature's log-likelihood ratio against `odds`, or 0 if below `min_lift`."""
        counts = np.stack([pos_counts, self.in_negative])
        expected = np.outer([odds, 1], counts.sum(axis=0)) / (odds + 1)
        llr = (counts * np.log((counts + 1e-9) / (expected + 1e-9))).sum(axis=0)
        return llr * _meets_odds_threshold(*counts, min_lift * self.odds)


def _is_first_occurrence(sample: LabelledSample) -> np.ndarray:
    """Return a mask of texts that share no MinHash value with an earlier text of the same label.

    Without this deduplication, near-duplicates would count as independent evidence for their words.
    """
    min_hashes = np.zeros((_MIN_HASHES, len(sample.texts)), np.uint64)
    for rows in text_slices(sample.texts, _SLICE_BYTES):
        shingles, counts = tokenize_alphanumeric(sample.texts[rows]).shingles(
            _SHINGLE_WORDS
        )
        starts = sizes_to_offsets(counts)[:-1][counts > 0]
        for seed, min_hash in enumerate(min_hashes[:, rows]):
            min_hash[counts > 0] = np.minimum.reduceat(
                mix64(shingles + np.uint64(seed)), starts
            )
    keys = min_hashes + sample.labels.astype(np.uint64)
    first_indices = np.hstack([np.unique(row, return_index=True)[1] for row in keys])
    return np.bincount(first_indices, minlength=len(sample.texts)) == _MIN_HASHES


def _features_by_slice(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each word's features and text index, one slice of texts at a time."""
    for rows in [slice(0, 0), *text_slices(texts, _SLICE_BYTES)]:
        words = tokenize_alphanumeric(texts[rows])
        yield hash_word_features(words), rows.start + sizes_to_row_indices(words.counts)


def _distinct_pairs(
    features: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (feature, text index) pairs, ignoring feature values below zero."""
    pairs = np.sort((features << np.int64(_TEXT_BITS) | text_idx)[features >= 0])
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << _TEXT_BITS)


def _count_document_frequencies(texts: pa.Array) -> np.ndarray:
    """Return two rows: the features in ascending order and the number of texts containing each."""
    batches = (_distinct_pairs(*part)[0] for part in _features_by_slice(texts))
    return sum_by_key(
        np.stack(np.unique(features, return_counts=True)) for features in batches
    )


def _find_feature_occurrences(
    texts: pa.Array, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each matching word's feature indices in `candidates` (-1 if absent) and text index."""
    occurrences, text_indices = [], []
    for features, text_idx in _features_by_slice(texts):
        indices = find(candidates, features.ravel()).reshape(features.shape)
        has_match = (indices >= 0).any(axis=0)
        occurrences.append(indices[:, has_match].astype(np.int32))
        text_indices.append(text_idx[has_match])
    return np.hstack(occurrences), np.hstack(text_indices)


def _meets_odds_threshold(
    pos_counts: np.ndarray, neg_counts: np.ndarray, min_odds: float
) -> np.ndarray:
    return (pos_counts > 1) & (pos_counts >= min_odds * neg_counts)
