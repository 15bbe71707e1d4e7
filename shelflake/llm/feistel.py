"""A keyed permutation of an index range of any size, computed independently for each index.

A Feistel network permutes all integers of a given even bit width. Reapplying it until a value falls
back into range, known as cycle-walking, restricts it to a permutation of that range.
See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (CT-RSA 2002). Not for cryptographic use.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np

from shelflake.llm.arrays import mix64

_NUM_SUBKEYS = 8


class FeistelPermutation:
    def __init__(self, size: int, key: str) -> None:
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._subkeys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _NUM_SUBKEYS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._subkeys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._subkeys[::-1])

    def _walk(self, indices: np.ndarray, subkeys: Sequence[np.uint64]) -> np.ndarray:
        """Apply cycle-walking. At least a quarter of the network's domain is in range, so walks are short."""
        if np.any((indices < 0) | (indices >= self._size)):
            raise ValueError(f"places must lie between 0 and {self._size - 1}")
        values = indices.astype(np.uint64)
        pending = np.arange(len(indices))
        while len(pending):
            values[pending] = self._network(values[pending], subkeys)
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, subkeys: Sequence[np.uint64]) -> np.ndarray:
        """Apply the Feistel rounds, then swap the halves so that reversing the subkeys gives the inverse."""
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for subkey in subkeys:
            left, right = right, left ^ (mix64(right ^ subkey) & mask)
        return (right << self._half_bits) | left
