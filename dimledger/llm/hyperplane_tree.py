"""A multiway hyperplane tree over vectors that finds largest inner products exactly.

A node has several split points, and each of its vectors belongs to the nearest one. For every
pair of split points the tree knows between which distances of the first all vectors of the second
one's subtree lie. A search for scores in a window is a search for distances in a ring around the
query, so a subtree goes when, seen from any split point beside it, the ring and the subtree's
range cannot meet. What is left is compared exactly.

Inner products become distances through one more component that gives all vectors the same
length, while a query has zero there.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class _Node:
    points: np.ndarray  # split points with their added component
    children: list[int]  # a node's number, or -1 - leaf
    number: int


@dataclass
class HyperplaneTree:
    """``length`` is at least every vector's; ``low`` and ``high`` hold, per node, the distances
    from each split point (row) to the vectors of each subtree (column)."""

    length: float
    nodes: list[_Node] = field(default_factory=list)
    #: Split point that each leaf's vectors are nearest to.
    centres: list[np.ndarray] = field(default_factory=list)
    ways: int = 8
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, length: float, leaf_rows: int, ways: int = 8) -> HyperplaneTree:
        """Split ``sample`` until no leaf has more than ``leaf_rows`` of its rows. The ranges are
        still open: they come from all vectors."""
        tree = cls(length, ways=ways)
        points = np.unique(tree.lifted(sample), axis=0)
        tree._grow(points, leaf_rows, points[:1] if len(points) else np.zeros((1, sample.shape[1] + 1)))
        tree.low, tree.high = np.full((len(tree.nodes), ways, ways), np.inf), np.full((len(tree.nodes), ways, ways), -np.inf)
        return tree

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        return np.concatenate([vectors, rest[:, None]], axis=1)

    def _grow(self, points: np.ndarray, leaf_rows: int, centre: np.ndarray) -> int:
        if len(points) <= leaf_rows:
            self.centres.append(centre[0])
            return -len(self.centres)
        # Split points far from each other: each next one is the farthest from those chosen.
        chosen, away = [0], _distances(points, points[:1])[:, 0]
        while len(chosen) < min(self.ways, len(points)):
            chosen.append(int(away.argmax()))
            away = np.minimum(away, _distances(points, points[chosen[-1:]])[:, 0])
        node = _Node(points[chosen], [], len(self.nodes))
        self.nodes.append(node)
        nearest = _distances(points, node.points).argmin(axis=1)
        node.children = [self._grow(points[nearest == k], leaf_rows, node.points[k : k + 1]) for k in range(len(chosen))]
        return node.number

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector; widens the ranges to take them in."""
        points, leaf = self.lifted(vectors), np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(points)))] if self.nodes and len(points) else []
        while waiting:
            at, rows = waiting.pop()
            node = self.nodes[at]
            distances = _distances(points[rows], node.points)
            nearest = distances.argmin(axis=1)
            for k, child in enumerate(node.children):
                mine = nearest == k
                if not mine.any():
                    continue
                width = len(node.points)
                self.low[at, :width, k] = np.minimum(self.low[at, :width, k], distances[mine].min(axis=0))
                self.high[at, :width, k] = np.maximum(self.high[at, :width, k], distances[mine].max(axis=0))
                if child < 0:
                    leaf[rows[mine]] = -1 - child
                else:
                    waiting.append((child, rows[mine]))
        return leaf

    def ring(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances from each query at which scores lie between ``low`` and ``high``."""
        both = np.einsum("ij,ij->i", queries, queries) + self.length**2
        slack = 1e-6 * np.sqrt(both)  # more than rounding can move a distance
        inner, outer = (np.sqrt(np.maximum(both - 2 * s, 0)) for s in (np.minimum(high, both / 2), np.maximum(low, -both)))
        return inner - slack, outer + slack

    def surviving(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves (columns) may hold vectors that score between ``low`` and ``high``."""
        inner, outer = self.ring(queries, low, high)
        points = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1)
        alive = np.zeros((len(queries), len(self.centres)), bool)
        if not self.nodes:
            alive[:] = True
            return alive
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            at, rows = waiting.pop()
            node = self.nodes[at]
            distances = _distances(points[rows], node.points)
            for k, child in enumerate(node.children):
                near, far = self.low[at, : len(node.points), k], self.high[at, : len(node.points), k]
                nearest = np.maximum(distances - far, near - distances).max(axis=1)
                farthest = (distances + far).min(axis=1)
                kept = rows[(nearest <= outer[rows]) & (farthest >= inner[rows])]
                if child < 0:
                    alive[kept, -1 - child] = True
                elif len(kept):
                    waiting.append((child, kept))
        return alive

    def promising(self, queries: np.ndarray, high: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` leaves of each query whose split points lie nearest to the ring's inside."""
        inner, _ = self.ring(queries, high, high)
        points = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1)
        off = np.abs(_distances(points, np.stack(self.centres)) - np.maximum(inner, 0)[:, None])
        first = np.zeros(off.shape, bool)
        np.put_along_axis(first, np.argsort(off, axis=1, kind="stable")[:, :count], True, axis=1)
        return first


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared = np.einsum("ij,ij->i", points, points)[:, None] + np.einsum("ij,ij->i", others, others) - 2 * points @ others.T
    return np.sqrt(np.maximum(squared, 0))
