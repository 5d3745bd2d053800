"""Find vectors whose inner products with anchors fall in given windows, pruning most scoring.

For anchors ``a`` and ``b`` and a candidate ``c``, ``|a.c - b.c| <= |a - b| |c|``. A candidate's
score bounds at a parent anchor, widened by the edge length times the candidate's norm, therefore
bound its score at the child. The exact score is computed only if those bounds overlap a window,
which also tightens the bounds for descendant anchors. The root is the origin, where all scores
are 0.
"""

from dataclasses import dataclass

import numpy as np

from tagloom.llm.ragged import Ragged, concat_ranges

ORIGIN = -1

# Candidates per tree traversal. Later batches are pruned by the windows earlier ones narrowed.
_CANDIDATES_PER_BATCH = 2048

# Pad each edge by this fraction of its endpoints' norms to cover all rounding error in a bound.
_ROUNDING_TOLERANCE = 1e-9


def minimum_spanning_tree(
    anchors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the minimum spanning tree over the origin and the anchors using Prim's algorithm.

    Returns the anchor row indices in topological order (parents first), the position of each
    anchor's parent in that order (or ``ORIGIN``), and the length of the edge to that parent.
    """
    points = anchors.astype(np.float64)
    sq_norms = (points * points).sum(axis=1)
    min_sq_dists = sq_norms.copy()
    nearest = np.full(len(points), ORIGIN)
    order = np.zeros(len(points), np.int64)
    unvisited = np.ones(len(points), bool)
    for position in range(len(points)):
        order[position] = row = np.where(unvisited, min_sq_dists, np.inf).argmin()
        unvisited[row] = False
        sq_dists = sq_norms + sq_norms[row] - 2 * (points @ points[row])
        is_closer = unvisited & (sq_dists < min_sq_dists)
        min_sq_dists[is_closer], nearest[is_closer] = sq_dists[is_closer], position

    parents, ends = nearest[order], points[order]
    starts = np.where((parents == ORIGIN)[:, None], 0, ends[parents])
    edge_lengths, *endpoint_norms = np.linalg.norm(
        [ends - starts, starts, ends], axis=2
    )
    return order, parents, edge_lengths + _ROUNDING_TOLERANCE * sum(endpoint_norms)


def choose_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return float64 (faster) if inner products of these integer rows are exact in it, else int64."""
    max_product = (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    )
    return np.float64 if max_product < 2**52 else np.int64


class TopKCandidates:
    """The running top ``k`` candidates in each window of an anchor, by descending score, then id."""

    def __init__(self, floors: np.ndarray, ceilings: np.ndarray, k: int):
        self.numbers = np.flatnonzero(floors <= ceilings)
        self.floors, self.ceilings, self.k = (
            floors[self.numbers],
            ceilings[self.numbers],
            k,
        )
        self.ids = self.scores = np.zeros(0, np.int64)

    def overlapping(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Return the indices of the score intervals that overlap any window."""
        overlaps = (upper >= self.floors[:, None]) & (lower <= self.ceilings[:, None])
        return np.flatnonzero(overlaps.any(axis=0))

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top ``k``, raising each full window's floor to its k-th score."""
        in_window = self.overlapping(scores, scores)
        if len(in_window):
            ids = np.append(self.ids, ids[in_window])
            scores = np.append(self.scores, scores[in_window])
            order = np.lexsort([ids, -scores])
            starts, counts = self._spans(scores[order])
            is_full = counts == self.k
            self.floors[is_full] = scores[order[starts[is_full] + self.k - 1]]
            top_indices = order[np.unique(concat_ranges(starts, counts))]
            self.ids, self.scores = ids[top_indices], scores[top_indices]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return window indices, ids and scores. A candidate may appear in several windows."""
        starts, counts = self._spans(self.scores)
        indices = concat_ranges(starts, counts)
        return self.numbers.repeat(counts), self.ids[indices], self.scores[indices]

    def _spans(self, scores_desc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(-scores_desc, -self.ceilings)
        return starts, (
            np.searchsorted(-scores_desc, -self.floors, "right") - starts
        ).clip(max=self.k)


@dataclass(frozen=True)
class AnchorTree:
    """Integer ``anchors`` in ``minimum_spanning_tree`` order, each with inclusive score windows."""

    anchors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray
    labels: np.ndarray
    floors: Ragged
    ceilings: Ragged

    def search(
        self, candidates: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int
    ) -> tuple[list[TopKCandidates], int]:
        """Return each anchor's top candidates with a different label, and the number scored."""
        dtype = choose_exact_dtype(self.anchors, candidates)
        anchors, n_scored = self.anchors.astype(dtype), 0
        top_k_by_anchor = [
            TopKCandidates(*window, k) for window in zip(self.floors, self.ceilings)
        ]
        for start in range(0, len(candidates), _CANDIDATES_PER_BATCH):
            batch = slice(start, start + _CANDIDATES_PER_BATCH)
            vectors = candidates[batch].astype(dtype)
            norms = np.linalg.norm(vectors, axis=1)
            # The last row stays zero and represents the origin.
            lower, upper = np.zeros((2, len(anchors) + 1, len(vectors)))
            for node, (parent, top_k) in enumerate(zip(self.parents, top_k_by_anchor)):
                margin = self.edges[node] * norms
                lower[node], upper[node] = (
                    lower[parent] - margin,
                    upper[parent] + margin,
                )
                rows = top_k.overlapping(lower[node], upper[node])
                rows = rows[labels[batch][rows] != self.labels[node]]
                scores = vectors.take(rows, axis=0) @ anchors[node]
                lower[node, rows] = upper[node, rows] = scores
                top_k.offer(ids[batch][rows], scores.astype(np.int64))
                n_scored += len(rows)
        return top_k_by_anchor, n_scored
