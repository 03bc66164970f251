"""An M-tree for best-first maximum inner product search over integer vectors.

Based on Ciaccia, Patella and Zezula, "M-tree" (1997). The inner product is not a metric, so each
vector x is augmented with a component that gives it a common norm R, and each query q with a zero.
Their squared distance is then |q|² + R² - 2 q·x, and the nearest vectors have the highest scores.

Distances are floating-point and are used only to prune pages, with a tolerance for rounding error.
Scores are exact integers, so ties are detected exactly.
"""

import heapq
import math
from itertools import chain, count
from typing import NamedTuple

import numpy as np

PAGE_SIZE = 256
FAN_OUT = 16
NO_SCORE = np.iinfo(np.int64).min


def lift_to_sphere(vectors: np.ndarray, squared_norm: float) -> np.ndarray:
    """Append a component to each vector so that it has the given squared norm."""
    points = vectors.astype(float)
    residual = np.maximum(squared_norm - np.square(points).sum(axis=1), 0)
    return np.column_stack([points, np.sqrt(residual)])


def nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to the nearest lifted pivot for each lifted point."""
    nearest = np.argmax(points @ pivots.T, axis=1)
    return nearest, np.linalg.norm(points - pivots[nearest], axis=1)


class Query:
    """A query vector with methods for converting scores to distances."""

    def __init__(self, vector: np.ndarray, squared_norm: float):
        self.vector = vector
        self._squares = float(vector @ vector) + squared_norm

    def distance(self, scores):
        return np.sqrt(np.maximum(self._squares - 2.0 * scores, 0))

    def reach(self, score: int) -> float:
        """Return a search radius beyond which every vector scores less than ``score``."""
        if score == NO_SCORE:
            return math.inf
        return self.distance(score) + 1e-6 * math.sqrt(self._squares)


class _Page(NamedTuple):
    """The entries of a tree node. Leaves have ids; internal nodes have radii and children."""

    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray | float = 0.0
    ids: np.ndarray | None = None
    children: tuple["_Page", ...] = ()


class MetricTree:
    """A bulk-loaded M-tree. ``scored`` counts the inner products computed across all searches."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        squared_norm: float,
        page_size=PAGE_SIZE,
    ):
        self._ids = ids
        self._vectors = vectors
        self._page_size = page_size
        self._points = lift_to_sphere(vectors, squared_norm)
        self._random = np.random.default_rng(0)
        self._root = self._page(np.arange(len(ids)), np.zeros(len(ids)))
        self.scored = 0

    def _page(self, rows: np.ndarray, parent_distances: np.ndarray) -> _Page:
        if len(rows) <= self._page_size:
            return _Page(self._vectors[rows], parent_distances, ids=self._ids[rows])
        sample = self._random.choice(
            len(rows), min(FAN_OUT, 2 * len(rows) // self._page_size)
        )
        nearest, distances = nearest_pivots(
            self._points[rows], self._points[rows[sample]]
        )
        # A pivot assigned most of the rows, e.g. due to duplicate vectors, gets two subtrees.
        groups = [np.flatnonzero(nearest == pivot) for pivot in np.unique(nearest)]
        splits = [
            np.array_split(group, 2 if 2 * len(group) > len(rows) else 1)
            for group in groups
        ]
        groups = list(chain.from_iterable(splits))
        pivots = sample[[nearest[group[0]] for group in groups]]
        return _Page(
            self._vectors[rows[pivots]],
            parent_distances[pivots],
            np.array([distances[group].max() for group in groups]),
            children=tuple(
                self._page(rows[group], distances[group]) for group in groups
            ),
        )

    def search(
        self,
        query: Query,
        k: int,
        exclude_id: int | None = None,
        min_score: int = NO_SCORE,
    ):
        """Return the top-k ids and scores at or above ``min_score``, breaking ties by lowest id."""
        ids = top_scores = np.zeros(0, np.int64)
        radius, counter = query.reach(min_score), count()
        queue = [(0.0, next(counter), self._root, 0.0)]
        while queue and queue[0][0] <= radius:
            _, _, page, parent_distance = heapq.heappop(queue)
            # Apply the triangle inequality to stored distances to prune entries before scoring.
            candidates = np.flatnonzero(
                np.abs(page.parent_distances - parent_distance) <= radius + page.radii
            )
            scores = page.vectors[candidates] @ query.vector
            self.scored += len(candidates)
            if page.children:
                for entry, distance in zip(candidates, query.distance(scores)):
                    bound = distance - page.radii[entry]
                    heapq.heappush(
                        queue, (bound, next(counter), page.children[entry], distance)
                    )
            elif (is_eligible := scores >= min_score).any():
                is_eligible &= page.ids[candidates] != exclude_id
                ids = np.append(ids, page.ids[candidates[is_eligible]])
                top_scores = np.append(top_scores, scores[is_eligible])
                order = np.lexsort((ids, -top_scores))[:k]
                ids, top_scores = ids[order], top_scores[order]
                if len(top_scores) == k:
                    min_score = top_scores[-1]
                    radius = query.reach(top_scores[-1])
        return ids, top_scores
