"""A ball tree over sparse vectors, for the exact largest inner products.

Vectors are whole numbers, none negative. Every node of the tree is a ball: the centroid of its
vectors and a radius that reaches all of them. No vector ``v`` in a ball can have a larger product
with a query ``q`` than ``q . centroid + |q| * radius``, where ``|q|`` needs only the terms that occur
in the ball. A search opens the ball with the highest such bound first, and ends when no ball is left
that can beat the results so far.

Bounds are floating-point numbers, rounded up by more than their error; scores are exact integers.
"""

from __future__ import annotations

import heapq

import numpy as np

LEAF_SIZE = 32
# Far above the rounding error of sums of a million terms, far below what would weaken a bound.
SLACK = 1e-9


class BallTree:
    """The tree of one block of vectors.

    Vector ``i`` belongs to ``ids[i]`` and has the terms and values from ``starts[i]`` up to
    ``starts[i + 1]``; there is at least one vector, and none is empty.
    """

    def __init__(self, ids: list, starts: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.ids, self.starts, self.values = ids, starts, values
        self.vocabulary, self.terms = np.unique(terms, return_inverse=True)
        self.floats = self.values.astype(np.float64)
        self.squares = np.add.reduceat(self.floats**2, self.starts[:-1])
        self.centroids, self.radii, self.children, self.rows = [], [], [], []
        self._grow(np.arange(len(ids)))
        # One row a term, so that a query reads only its own.
        self.by_term = np.ascontiguousarray(np.array(self.centroids).T)
        self.inside = self.by_term > 0
        self.radii = np.array(self.radii)

    def _postings(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all entries of ``rows``, and where each row begins among them."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        begins = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[rows] - begins, sizes) + np.arange(sizes.sum()), begins

    def _grow(self, rows: np.ndarray) -> int:
        """Add the node of ``rows`` and all nodes below it; returns its number."""
        at, begins = self._postings(rows)
        terms, floats = self.terms[at], self.floats[at]

        def distances(center: np.ndarray) -> np.ndarray:
            size = center @ center
            squared = self.squares[rows] + size - 2 * np.add.reduceat(floats * center[terms], begins)
            return np.maximum(squared, 0) + SLACK * (self.squares[rows] + size)

        centroid = np.bincount(terms, floats, len(self.vocabulary)) / len(rows)
        away = distances(centroid)
        node = len(self.centroids)
        self.centroids.append(centroid)
        self.radii.append(np.sqrt(away.max()) * (1 + SLACK))
        self.children.append(())
        self.rows.append(rows)
        if len(rows) > LEAF_SIZE:
            # Two balls around vectors that are far apart.
            one = self._dense(rows[away.argmax()])
            from_one = distances(one)
            other = self._dense(rows[from_one.argmax()])
            nearer = from_one - distances(other)
            order = np.argsort(nearer, kind="stable")
            # Each goes to the nearer one, but an eighth at least to either, so the tree stays low.
            cut = np.clip((nearer < 0).sum(), len(rows) // 8, len(rows) - len(rows) // 8)
            self.children[node] = (self._grow(rows[order[:cut]]), self._grow(rows[order[cut:]]))
        return node

    def _dense(self, row: int) -> np.ndarray:
        span = slice(self.starts[row], self.starts[row + 1])
        return np.bincount(self.terms[span], self.floats[span], len(self.vocabulary))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> int:
        """Offer ``best`` every row that may belong to the query's results; returns the rows scored."""
        place = np.searchsorted(self.vocabulary, terms)
        known = place < len(self.vocabulary)
        known[known] = self.vocabulary[place[known]] == terms[known]
        place, weights = place[known], weights[known]
        if not len(place):
            return 0
        floats = weights.astype(np.float64)
        lengths = np.sqrt(floats**2 @ self.inside[place])
        bounds = (floats @ self.by_term[place] + lengths * self.radii) * (1 + SLACK) + 1
        query = np.zeros(len(self.vocabulary), np.int64)
        query[place] = weights
        scored = 0
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= best.least():
            _, node = heapq.heappop(queue)
            for child in self.children[node]:
                heapq.heappush(queue, (-bounds[child], child))
            if not self.children[node]:
                rows = self.rows[node]
                at, begins = self._postings(rows)
                scores = np.add.reduceat(query[self.terms[at]] * self.values[at], begins)
                for i in np.flatnonzero(scores >= best.least()):
                    best.offer(self.ids[rows[i]], int(scores[i]))
                scored += len(rows)
        return scored


class Best:
    """The ``k`` highest positive scores of a query so far; of equal ones, those with the lowest ids."""

    def __init__(self, k: int):
        self.k, self.heap = k, []

    def least(self) -> int:
        """A score below this one can't enter the results any more."""
        return self.heap[0][0] if len(self.heap) == self.k else 1

    def offer(self, name: int | None, score: int) -> None:
        # Vectors without an id come last among equal scores.
        entry = (score, -float("inf") if name is None else -name, name)
        if len(self.heap) < self.k:
            heapq.heappush(self.heap, entry)
        elif entry[:2] > self.heap[0][:2]:
            heapq.heapreplace(self.heap, entry)
