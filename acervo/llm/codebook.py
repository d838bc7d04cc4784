"""Dictionary encoding of the most frequent words' hash keys to reduce shuffle size."""

import numpy as np

from acervo.llm.arrays import find


class Codebook:
    """Maps selected word hashes to sequential codes from 0. Other words keep their 64-bit hash.

    Hashes are incompressible, whereas a sorted list of codes takes about one byte per entry.
    A hash is no more likely to collide with a code than with the hash that code replaces.
    """

    def __init__(self, keys: np.ndarray):
        self._keys = np.sort(keys)

    def codes_of(self, keys: np.ndarray) -> np.ndarray:
        indices = find(self._keys, keys)
        return np.where(indices >= 0, indices, keys)

    def keys_of(self, codes: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return codes
        is_encoded = codes.view(np.uint64) < len(self._keys)
        return np.where(is_encoded, self._keys.take(codes, mode="clip"), codes)
