"""Brute-force reference implementations of the similarity joins."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def jaccard_adjacency(
    texts: Sequence[str], width: int = 5, threshold: float = 0.8
) -> np.ndarray:
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        for words in tokenized
    ]
    adjacency = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            intersection_size = len(left & right)
            adjacency[i, j] = (
                intersection_size / (len(left) + len(right) - intersection_size)
                >= threshold
            )
    return adjacency | adjacency.T


def cosine_adjacency(vectors: np.ndarray, threshold: float = 0.95) -> np.ndarray:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def groups_of(adjacency: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """Return (index, degree, root, is_root) per node, where root is the lowest index in its connected component."""
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = next_roots
    return [
        (node, int(adjacency[node].sum()), int(root), bool(root == node))
        for node, root in enumerate(roots)
    ]
