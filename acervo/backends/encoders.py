"""Text encoders that run on the executors, and the Arrow UDFs that apply them."""

import hashlib
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from acervo.functions.columns import ColumnOrName
from acervo.matrices import PACKED_VECTOR, pack, to_vectors, normalize_rows

# Instruction prefix for retrieval queries. Passages are encoded without a prefix.
RETRIEVAL_INSTRUCTION = "Represent this sentence for searching relevant passages:"

DEFAULT_BATCH_SIZE = 256

_TOKEN = re.compile(r"[^\W_]+")


def tokenize(text: str) -> list[str]:
    """Split the text into lowercase alphanumeric tokens."""
    return _TOKEN.findall(text.lower())


class _WordDigestCache(dict):
    """Maps each whitespace-delimited word to the concatenated 4-byte MD5 prefixes of its tokens.

    Splitting on whitespace and caching per word is several times faster than regex tokenization.
    """

    MAX_WORDS, MAX_WORD_CHARS = 1 << 19, 64

    def __missing__(self, word: str) -> bytes:
        hashers = (
            hashlib.md5(token.encode(), usedforsecurity=False)
            for token in _TOKEN.findall(word)
        )
        digests = b"".join(hasher.digest()[:4] for hasher in hashers)
        if len(self) >= self.MAX_WORDS:
            self.clear()
        if len(word) <= self.MAX_WORD_CHARS:
            self[word] = digests
        return digests


_WORD_DIGESTS = _WordDigestCache()


def hash_tokens(text: str) -> np.ndarray:
    """Return a 32-bit hash of each token in the text, in order."""
    return np.frombuffer(
        b"".join(map(_WORD_DIGESTS.__getitem__, text.lower().split())), ">u4"
    )


class Encoder(ABC):
    """Base class for encoding texts as fixed-dimension vectors.

    An encoder is a small, hashable config object serialized to the executors. Each worker caches
    the first instance it receives, so a `cached_property` is loaded only once per worker.
    """

    width: int

    @abstractmethod
    def encode(self, texts: Sequence[str], max_tokens: int | None = None) -> np.ndarray:
        """Return a matrix with one row per text, truncating each text to `max_tokens` if set."""

    def exceeds(self, text: str, max_tokens: int) -> bool:
        """Return whether the text exceeds `max_tokens`. Override to use a different tokenizer."""
        return len(text) > max_tokens and len(tokenize(text)) > max_tokens


@dataclass(frozen=True)
class HashingEncoder(Encoder):
    """Hashes tokens into `width` buckets and L2-normalizes the counts. Requires no model.

    See Weinberger et al., "Feature Hashing for Large Scale Multitask Learning", ICML 2009.
    """

    width: int

    def encode(self, texts: Sequence[str], max_tokens: int | None = None) -> np.ndarray:
        counts = np.zeros((len(texts), self.width))
        for row, text in enumerate(texts):
            hashes = hash_tokens(text)[:max_tokens]
            counts[row] = np.bincount(hashes % self.width, minlength=self.width)
        return normalize_rows(counts)


@dataclass(frozen=True)
class ModelEncoder(Encoder):
    """Wraps a local model. `load` returns a callable mapping `(texts, max_tokens)` to a matrix."""

    width: int
    load: Callable[[], Callable[[list[str], int | None], np.ndarray]] = field(
        compare=False
    )
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @cached_property
    def _model(self) -> Callable[[list[str], int | None], np.ndarray]:
        return self.load()

    def encode(self, texts: Sequence[str], max_tokens: int | None = None) -> np.ndarray:
        return np.asarray(self._model(list(texts), max_tokens))


def format_search_query(question: ColumnOrName) -> Column:
    """Prefix the question with the retrieval instruction."""
    return F.concat(F.lit(RETRIEVAL_INSTRUCTION), question)


def encode(
    text: ColumnOrName, encoder: Encoder, batch_size: int = DEFAULT_BATCH_SIZE
) -> Column:
    """Encode each text without truncation, preserving nulls. Encoder errors fail the job."""

    @F.arrow_udf("array<float>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        matrix = _encode_all(encoder, texts.drop_null(), batch_size)
        return to_vectors(matrix, texts.is_valid().to_numpy(zero_copy_only=False))

    # Mark as non-deterministic so a downstream filter on the vector does not re-evaluate the UDF.
    return encode_texts.asNondeterministic()(text)


def encode_for_search(text: ColumnOrName, encoder: Encoder) -> Column:
    """Encode texts as packed vectors at the encoder's full precision. Texts must be non-null."""

    @F.arrow_udf(PACKED_VECTOR)
    def encode_and_pack(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            map(pack, _encode_batches(encoder, texts, DEFAULT_BATCH_SIZE))
        )

    return encode_and_pack.asNondeterministic()(text)


def try_encode(text: ColumnOrName, encoder: Encoder) -> Column:
    """Encode each full text individually, returning null for null input or on failure."""

    @F.arrow_udf("array<float>")
    def try_encode_texts(texts: pa.Array) -> pa.Array:
        model = _get_cached_encoder(encoder)
        matrix = np.zeros((len(texts), model.width), np.float32)
        valid_mask = texts.is_valid().to_numpy(zero_copy_only=False).copy()
        for row in np.flatnonzero(valid_mask):
            try:
                matrix[row] = model.encode([texts[row].as_py()]).reshape(model.width)
            except Exception:
                valid_mask[row] = False
        return to_vectors(matrix[valid_mask], valid_mask)

    return try_encode_texts.asNondeterministic()(text)


def encode_lists(
    texts: ColumnOrName, encoder: Encoder, batch_size: int, max_tokens: int
) -> Column:
    """Encode each text array as `(vector, truncated)` structs, preserving order and null arrays.

    Each batch is flattened, encoded and regrouped inside the UDF to avoid a shuffle.
    """

    @F.arrow_udf("array<struct<vector: array<float>, truncated: boolean>>")
    def encode_text_lists(lists: pa.Array) -> pa.Array:
        flat = lists.flatten()
        model = _get_cached_encoder(encoder)
        vectors = to_vectors(_encode_all(model, flat, batch_size, max_tokens))
        truncated = pa.array(
            [model.exceeds(text.as_py(), max_tokens) for text in flat], pa.bool_()
        )
        results = pa.StructArray.from_arrays(
            [vectors, truncated], ["vector", "truncated"]
        )
        offsets = np.append(0, np.cumsum(lists.value_lengths().fill_null(0)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), results, mask=lists.is_null()
        )

    return encode_text_lists.asNondeterministic()(texts)


def _encode_all(
    encoder: Encoder, texts: pa.Array, batch_size: int, max_tokens: int | None = None
) -> np.ndarray:
    batches = _encode_batches(encoder, texts, batch_size, max_tokens)
    return np.concatenate([np.empty((0, encoder.width)), *batches], dtype=np.float32)


def _encode_batches(
    encoder: Encoder, texts: pa.Array, batch_size: int, max_tokens: int | None = None
) -> Iterator[np.ndarray]:
    model = _get_cached_encoder(encoder)
    for start in range(0, len(texts), batch_size):
        batch = texts.slice(start, batch_size).to_pylist()
        vectors = model.encode(batch, max_tokens)
        if vectors.shape != (len(batch), model.width):
            raise ValueError(
                f"the encoder gave shape {vectors.shape} for {len(batch)} texts"
            )
        yield vectors


@lru_cache(maxsize=4)
def _get_cached_encoder(encoder: Encoder) -> Encoder:
    """Return this process's cached instance of an equal encoder, reusing its loaded state."""
    return encoder
