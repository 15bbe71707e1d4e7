"""Cover trees over unit vectors, with a dual-tree traversal to find similar pairs between two trees.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (ICML 2006), and Curtin et al.,
"Tree-Independent Dual-Tree Algorithms" (ICML 2013). The metric is chord distance: sqrt(2 - 2 cosine).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import compress
from typing import NamedTuple

import numpy as np

# Margin on distance bounds for floating-point error. Borderline cases fall back to the exact comparison.
DISTANCE_TOLERANCE = 1e-6

# Below this size, comparing points in one matrix product is cheaper than traversing a subtree.
_MIN_NODE_SIZE = 16


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class Node:
    """A cover tree node. `members` indexes `points`, all within `radius` of the first member, the `centre`."""

    def __init__(self, points: np.ndarray, members: np.ndarray) -> None:
        self._points = points
        self.members = members
        self.centre = points[members[0]]
        self.radius = float(cosine_to_distance((points[members] @ self.centre).min()))

    @cached_property
    def children(self) -> Siblings:
        """The next tree level, built lazily. Its scale is the largest power of two below the radius.

        Child centres are separated by more than that scale, cover all members within it, and include
        this node's own centre.
        """
        if self.radius <= DISTANCE_TOLERANCE:
            return Siblings(self._points, self.members, [])
        scale = 2.0 ** (math.ceil(math.log2(self.radius - DISTANCE_TOLERANCE / 2)) - 1)
        member_points = self._points[self.members]
        covers = member_points @ member_points.T >= 1 - scale**2 / 2
        parents = np.arange(len(member_points))
        is_unassigned = covers.sum(axis=1) > 1
        for centre in np.flatnonzero(is_unassigned):
            if is_unassigned[centre]:
                parents[covers[centre] & is_unassigned] = centre
                is_unassigned &= ~covers[centre]
        is_node = np.bincount(parents, minlength=len(member_points)) >= _MIN_NODE_SIZE
        nodes = [
            Node(self._points, self.members[parents == parent])
            for parent in np.flatnonzero(is_node)
        ]
        return Siblings(self._points, self.members[~is_node[parents]], nodes)


@dataclass(frozen=True)
class Siblings:
    """The children of one node: leaf points with zero radius (`singles`), followed by subtrees (`nodes`)."""

    points: np.ndarray
    singles: np.ndarray
    nodes: list[Node]

    @classmethod
    def tree(cls, points: np.ndarray) -> Siblings:
        return cls(points, np.arange(0), [Node(points, np.arange(len(points)))])

    @cached_property
    def centres(self) -> np.ndarray:
        return self.points[
            np.concatenate([self.singles, *(node.members[:1] for node in self.nodes)])
        ]

    @cached_property
    def radii(self) -> np.ndarray:
        return np.concatenate(
            [np.zeros(len(self.singles)), [node.radius for node in self.nodes]]
        )

    @property
    def members(self) -> np.ndarray:
        return np.concatenate([self.singles, *(node.members for node in self.nodes)])

    def where(self, mask: np.ndarray) -> Siblings:
        leaf_mask, node_mask = np.split(mask, [len(self.singles)])
        return Siblings(
            self.points, self.singles[leaf_mask], list(compress(self.nodes, node_mask))
        )


class PairBatch(NamedTuple):
    """Matching point indices from two trees: a Cartesian product if `complete`, otherwise element-wise."""

    left: np.ndarray
    right: np.ndarray
    complete: bool

    def swapped(self) -> PairBatch:
        return PairBatch(self.right, self.left, self.complete)


def find_similar_pairs(
    left: Siblings, right: Siblings, threshold: float
) -> Iterator[PairBatch]:
    """Yield each (left, right) pair with a cosine similarity of at least `threshold`, exactly once."""
    cosines = left.centres[: len(left.singles)] @ right.centres[: len(right.singles)].T
    if len(matches := np.flatnonzero(cosines >= threshold)):
        rows, columns = np.divmod(matches, len(right.singles))
        yield PairBatch(left.singles[rows], right.singles[columns], False)
    del cosines
    for node in left.nodes:
        yield from _traverse_dual_tree(node, right, threshold)
    if len(left.singles):
        leaves = Siblings(left.points, left.singles, [])
        for node in right.nodes:
            yield from map(
                PairBatch.swapped, _traverse_dual_tree(node, leaves, threshold)
            )


def _traverse_dual_tree(
    node: Node, candidates: Siblings, threshold: float
) -> Iterator[PairBatch]:
    """Accept or prune node pairs by their covering radii, otherwise recurse, alternating between trees."""
    distances = cosine_to_distance(candidates.centres @ node.centre)
    margin = node.radius + candidates.radii + DISTANCE_TOLERANCE
    max_distance = cosine_to_distance(threshold)
    accepted = distances + margin <= max_distance
    pruned = distances - margin > max_distance
    if accepted.any():
        yield PairBatch(node.members, candidates.where(accepted).members, True)
    if (undecided := ~accepted & ~pruned).any():
        yield from map(
            PairBatch.swapped,
            find_similar_pairs(candidates.where(undecided), node.children, threshold),
        )
