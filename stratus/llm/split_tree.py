"""A multiway tree over vectors that tells which parts can hold a given similarity.

Every inner node has a few split points, and a vector belongs to the nearest of them.  A
node also knows, for each split point and each of its subtrees, between which distances
from that point the subtree's vectors lie; the origin counts as one more point, so these
ranges include the vectors' lengths.  A search for inner products within a window becomes
a ring of distances around the query, and subtrees whose ranges miss the ring are left out.
"""

from __future__ import annotations

import numpy as np

#: Distances are rounded; ranges are widened by this share of the numbers involved.
SLACK = 1e-9


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of x from every point."""
    squares = (x * x).sum(1)[:, None] + (points * points).sum(1) - 2 * (x @ points.T)
    return np.sqrt(np.maximum(squares, 0))


class SplitTree:
    """`fanout` to the power of `depth` leaves, their split points taken from a sample.

    `low` and `high` hold the distance ranges by (node, point, subtree); they start out
    empty and must be filled from all vectors by `ranges` before `reach` is asked.
    """

    def __init__(self, sample: np.ndarray, fanout: int = 12, depth: int = 2):
        self.fanout, self.depth, self.dim = fanout, depth, sample.shape[1]
        self.nodes = (fanout ** depth - 1) // max(1, fanout - 1) if fanout > 1 else depth
        self.points = np.zeros((self.nodes, fanout + 1, self.dim))  # the last one is the origin
        self._fit(sample.astype(float), 0, 1)
        shape = (self.nodes, fanout + 1, fanout)
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)

    @property
    def leaves(self) -> int:
        return self.fanout ** self.depth

    def _fit(self, own: np.ndarray, node: int, level: int) -> None:
        """Choose split points that lie far apart, each the farthest from those before it."""
        if len(own):
            chosen = [0]
            nearest = distances(own, own[:1])[:, 0]
            while len(chosen) < self.fanout:
                chosen.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, distances(own, own[chosen[-1:]])[:, 0])
            self.points[node, :-1] = own[chosen]
        if level < self.depth:
            child = distances(own, self.points[node, :-1]).argmin(1)
            for k in range(self.fanout):
                self._fit(own[child == k], node * self.fanout + k + 1, level + 1)

    def _descend(self, x: np.ndarray):
        """(node, rows of x in it, their distances from its points, their subtree) of every node."""
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            if node >= self.nodes or not len(rows):
                continue
            away = distances(x[rows], self.points[node])
            child = away[:, :-1].argmin(1)
            yield node, rows, away, child
            waiting += [(node * self.fanout + k + 1, rows[child == k]) for k in range(self.fanout)]

    def place(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every row."""
        leaf = np.zeros(len(x), np.int64)
        for node, rows, _, child in self._descend(x):
            leaf[rows] = node * self.fanout + child + 1 - self.nodes
        return leaf

    def ranges(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(slot, least, greatest distance) for every range that these rows touch."""
        low, high = np.full(self.low.shape, np.inf), np.full(self.low.shape, -np.inf)
        for node, _, away, child in self._descend(x):
            for k in np.unique(child):
                low[node, :, k], high[node, :, k] = away[child == k].min(0), away[child == k].max(0)
        slots = np.flatnonzero(low.ravel() <= high.ravel())
        return slots, low.ravel()[slots], high.ravel()[slots]

    def reach(self, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For every query and leaf: can the leaf hold an inner product from least to most?"""
        alive = np.zeros((len(queries), self.leaves), bool)
        own = (queries * queries).sum(1)
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            node, rows = waiting.pop()
            if not len(rows):
                continue
            if node >= self.nodes:
                alive[rows, node - self.nodes] = True
                continue
            away = distances(queries[rows], self.points[node])[:, :, None]
            full = np.isfinite(self.high[node, -1])
            low, high = np.where(full, self.low[node], 0)[None], np.where(full, self.high[node], 0)[None]
            # |q - x|^2 = |q|^2 + |x|^2 - 2 qx, with |x| between the ranges from the origin
            size = own[rows, None]
            inner = size + low[:, -1] ** 2 - 2.0 * most[rows, None]
            outer = size + high[:, -1] ** 2 - 2.0 * least[rows, None]
            inner -= SLACK * (size + high[:, -1] ** 2 + np.abs(inner))
            outer += SLACK * (size + high[:, -1] ** 2 + np.abs(outer))
            inner = np.sqrt(np.maximum(inner, 0))[:, None]
            outer = np.where(outer < 0, -np.inf, np.sqrt(np.maximum(outer, 0)))[:, None]
            spare = np.sqrt(SLACK) * (away + high)
            misses = (low - away > outer + spare) | (away - high > outer + spare) | (away + high < inner - spare)
            open_ = full & ~misses.any(1)
            waiting += [(node * self.fanout + k + 1, rows[open_[:, k]]) for k in range(self.fanout)]
        return alive
