"""Helpers for loading tables as lists, strict JSON parsing, hashing and cosine similarity."""

import hashlib
import json
import math
import unicodedata
from collections import defaultdict
from functools import cache
from itertools import groupby
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

MISSING = object()
QUERY_INSTRUCTION = "Represent this sentence for searching relevant passages:"


@cache
class InputTables:
    """Expose a folder's Parquet tables as attributes, each lazily loaded as a list of records."""

    def __init__(self, folder: str):
        self.folder = folder

    def __getattr__(self, name: str) -> list[SimpleNamespace]:
        records = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        setattr(self, name, [SimpleNamespace(**record) for record in records])
        return getattr(self, name)


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def nulls_last(value) -> tuple:
    return value is None, value or ""


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MISSING


def get_nested_value(value, *path, kind=object):
    """Return the value at a path of keys and indices, or None if it is missing.

    Unless `kind` is `object`, also return None if the value is not exactly of that type.
    """
    for key in path:
        if not isinstance(value, list if isinstance(key, int) else dict):
            return None
        try:
            value = value[key]
        except LookupError:
            return None
    return value if kind in (object, type(value)) else None


def as_numeric_list(value) -> list | None:
    is_numeric = isinstance(value, list) and all(
        type(item) in (int, float) for item in value
    )
    return value if is_numeric else None


def is_valid_vector(vector, width=None) -> bool:
    is_finite = bool(vector) and all(
        value is not None and math.isfinite(value) for value in vector
    )
    return is_finite and width in (None, len(vector))


def is_valid_nonzero_vector(vector, width=64) -> bool:
    return is_valid_vector(vector, width) and any(vector)


@cache
def is_letter_or_number(character: str) -> bool:
    return unicodedata.category(character)[0] in "LN"


def words(text: str) -> list[str]:
    return [
        "".join(chars)
        for is_word, chars in groupby(text.lower(), is_letter_or_number)
        if is_word
    ]


@cache
def hashed(text: str, width: int, limit: int | None = None) -> list[float]:
    counts = np.zeros(width)
    for word in words(text)[:limit]:
        counts[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % width] += 1
    return l2_normalize(counts).tolist()


def l2_normalize(vectors) -> np.ndarray:
    vectors = np.asarray(vectors, dtype=float)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def score(a, b) -> float:
    return round(float(l2_normalize(a) @ l2_normalize(b)), 6)


def cosine_similarity_matrix(queries, points) -> np.ndarray:
    if not len(queries) or not len(points):
        return np.zeros((len(queries), len(points)))
    return (l2_normalize(queries) @ l2_normalize(points).T).round(6)


def md5_bucket(name: str) -> int:
    return int(hashlib.md5(name.encode()).hexdigest()[0], 16)
