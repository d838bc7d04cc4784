"""Vectorised word tokenization and 64-bit hashing of words and word shingles."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from acervo.llm.arrays import GOLDEN_RATIO, hash_spans, mix64, concat_ranges
from acervo.llm.corpus import get_bytes_and_offsets

_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_LETTER_OR_DIGIT = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class WordSpans:
    """Words as byte spans of `data`. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.sizes)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles and the shingle count of each text.

        A text with fewer words yields a single shingle of all of them, or none if it has no words.
        """
        shingle_counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        shingle_starts = concat_ranges(self.offsets[:-1], shingle_counts)
        word_counts = np.repeat(self.counts, shingle_counts)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for offset in range(width):
            hashes *= GOLDEN_RATIO
            hashes += self.hashes.take(shingle_starts + offset, mode="clip") * (
                offset < word_counts
            )
        return mix64(hashes), shingle_counts


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, preserving case."""
    return _split(texts, _NOT_SPACE)


def tokenize_lowercase(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split texts on ASCII whitespace."""
    return _split(pc.ascii_lower(texts), _NOT_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric tokens, discarding punctuation and whitespace."""
    normalised = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
    return _split(pc.utf8_lower(normalised), _LETTER_OR_DIGIT)


def _split(texts: pa.Array, is_word_byte: np.ndarray) -> WordSpans:
    data, text_offsets = get_bytes_and_offsets(texts)
    in_word = np.frombuffer(data.tobytes().translate(is_word_byte.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, text_offsets))
