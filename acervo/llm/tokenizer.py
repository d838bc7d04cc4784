"""Public tokenizers, broadcast to the executors once and cached per Python worker while in use."""

import hashlib
import json
import os
import re
from array import array
from dataclasses import dataclass
from importlib.metadata import version
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from acervo.llm.arrays import sizes_to_offsets, concat_ranges
from acervo.llm.corpus import text_slices, to_binary
from acervo.llm.words import WordSpans, tokenize_whitespace
from acervo.llm.workers import WORKER_CACHE

_MAX_BYTES_PER_CALL = 1 << 16
_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_MEMO_SLOTS, _MEMO_IDS = 1 << 22, 1 << 24

# Preprocessing for a lowercasing BPE tokenizer with end-of-word markers. No step spans whitespace.
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters and trailing punctuation, which the steps above map character by character.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?]*)")


class Encoder(Protocol):
    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""


_loaded: dict[str, Encoder] = WORKER_CACHE


@dataclass(frozen=True)
class Tokenizer:
    """Encodes full texts without truncation, padding or special tokens such as BOS and EOS.

    `digest` identifies the vocabulary file's content and the tokenizer library version.
    """

    library: str
    digest: str
    _content: Broadcast

    @staticmethod
    def load(spark: SparkSession, file: str, folder: str | None = None) -> "Tokenizer":
        """Load a `.json` or `.model` file relative to `folder` (default: `$TOKENIZER_DIR`)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        library = _LIBRARIES[path.suffix]
        content = path.read_bytes()
        digest = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + content
        ).hexdigest()
        return Tokenizer(library, digest, spark.sparkContext.broadcast(content))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.digest not in _loaded:
            load_encoder = (
                _load_json_encoder
                if self.library == "tokenizers"
                else _SentencePieceEncoder
            )
            _loaded[self.digest] = load_encoder(self._content.value)
        return _loaded[self.digest].encode(texts)


class _BatchedTextEncoder:
    """Encodes in small batches, since the library's output is many times larger than its input."""

    def id_lists(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.uint32)], []
        for batch in text_slices(texts, _MAX_BYTES_PER_CALL):
            batch_ids = self.id_lists(
                texts[batch].to_numpy(zero_copy_only=False).tolist()
            )
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            counts.extend(map(len, batch_ids))
        return np.concatenate(ids), np.array(counts, np.int64)


class _SentencePieceEncoder(_BatchedTextEncoder):
    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def id_lists(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class _HuggingFaceEncoder(_BatchedTextEncoder):
    def __init__(self, content: bytes):
        # A Spark task has one core, but the library defaults to one thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()

    def id_lists(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _DirectBpeEncoder(_HuggingFaceEncoder):
    """Passes plain words directly to the BPE model, as preprocessing costs four times as much."""

    def __init__(self, content: bytes):
        super().__init__(content)
        normalise = self._model.normalizer.normalize_str
        pre_tokenize = self._model.pre_tokenizer.pre_tokenize_str
        plain_chars = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        self._spelling = {
            ord(char): pre_tokenize(normalise(char))[0][0] for char in plain_chars
        }

    def id_lists(self, texts: list[str]) -> list[list[int]]:
        bpe_tokenize = self._model.model.tokenize
        batch_ids = []
        for word in texts:
            if match := _PLAIN_WORD.fullmatch(word):
                tokens = bpe_tokenize(match[1].translate(self._spelling))
                batch_ids.append(
                    [token.id for token in tokens + bpe_tokenize(match[2])]
                )
            else:
                batch_ids.extend(super().id_lists([word]))
        return batch_ids


class _CachedWordEncoder:
    """Encodes word by word using a bounded, direct-mapped cache.

    Each slot stores only an entry index. Entries are appended on cache misses, and token ids are
    stored in two bytes until one needs more, so entry storage grows only as words are cached.
    """

    def __init__(self, word_encoder: Encoder):
        self._single_words = word_encoder
        self._clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) + len(self._hashes) > _MEMO_IDS:
            self._clear()
        words = tokenize_whitespace(texts)
        slots = (words.hashes % np.uint64(_MEMO_SLOTS)).view(np.int64)
        entries = self._slots.take(slots).astype(np.int64)
        misses = np.flatnonzero(np.asarray(self._hashes).take(entries) != words.hashes)
        _, unique_indices, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        new_entries = self._learn(words, misses[unique_indices])
        entries[misses], self._slots[slots[misses[unique_indices]]] = (
            new_entries[inverse],
            new_entries,
        )
        starts, ends = (
            np.asarray(self._bounds).take([entries, entries + 1]).astype(np.int64)
        )
        ids = (
            np.asarray(self._ids)
            .take(concat_ranges(starts, ends - starts))
            .astype(np.uint32)
        )
        return ids, np.diff(sizes_to_offsets(ends - starts)[words.offsets])

    def _learn(self, words: WordSpans, indices: np.ndarray) -> np.ndarray:
        sizes = words.sizes[indices]
        word_bytes = to_binary(
            words.data[concat_ranges(words.starts[indices], sizes)], sizes
        )
        ids, counts = self._single_words.encode(word_bytes.cast(pa.string()))
        if ids.max(initial=0) > np.iinfo(self._ids.typecode).max:
            self._ids = array("I", self._ids)
        first_entry = len(self._hashes)
        ends = len(self._ids) + np.cumsum(counts)
        for buffer, values in (
            (self._hashes, words.hashes[indices]),
            (self._bounds, ends),
            (self._ids, ids),
        ):
            buffer.frombytes(values.astype(buffer.typecode).tobytes())
        return np.arange(first_entry, len(self._hashes))

    def _clear(self) -> None:
        self._slots = np.zeros(_MEMO_SLOTS, np.int32)
        self._hashes, self._bounds, self._ids = (
            array("Q", [0]),
            array("I", [0, 0]),
            array("H"),
        )


def _load_json_encoder(content: bytes) -> Encoder:
    """Load a Hugging Face encoder, adding a word cache only if it cannot change the token ids."""
    config = json.loads(content)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    can_cache_words = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALISERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            token.split() == [token] and not _PLAIN_WORD.fullmatch(token)
            for token in added_tokens
        )
        and not config["model"].get("dropout")
    )
    return (
        _CachedWordEncoder(_DirectBpeEncoder(content))
        if can_cache_words
        else _HuggingFaceEncoder(content)
    )
