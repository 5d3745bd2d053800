"""Balanced clustering on the unit sphere, posting list assignment, and centroid graph search."""

from dataclasses import dataclass

import numpy as np

from tagloom.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from tagloom.llm.vectors import blocks
from tagloom.llm.words import mix64

_REFINEMENT_ITERATIONS = 8

# Keeps ratios to the nearest distance meaningful when a point coincides with a centroid.
_MIN_DISTANCE = 1e-3
_TIE_BREAK_SCALE = 1e-9 / 2**64


def fit_balanced_centroids(points: np.ndarray, n: int) -> np.ndarray:
    """Return the unit-norm centroids of ``n`` equal-sized clusters, found by recursive bisection."""
    if n == 1:
        total = points.sum(axis=0, keepdims=True)
        return total / max(np.linalg.norm(total), 1e-12)
    split_index = len(points) * (n // 2) // n
    axis = points[0] - points[-1]
    for _ in range(_REFINEMENT_ITERATIONS):
        left, right = np.split(
            points[np.argsort(points @ axis, kind="stable")], [split_index]
        )
        axis = right.mean(axis=0) - left.mean(axis=0)
    return np.concatenate(
        [
            fit_balanced_centroids(left, n // 2),
            fit_balanced_centroids(right, n - n // 2),
        ]
    )


def _dots_to_distances(dots: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * dots).clip(min=_MIN_DISTANCE**2))


def assign_posting_lists(
    points: np.ndarray,
    hashes: np.ndarray,
    centroids: np.ndarray,
    max_replicas: int,
    margin: float,
) -> Ragged:
    """Assign each point to its nearest centroid, replicating boundary points to nearby ones.

    A replica's extra distance over the nearest centroid is at most ``margin`` times that of the
    farthest candidate. Unlike a distance ratio, this threshold means the same in any dimension. A
    candidate closer to an already selected centroid than to the point is pruned, since a query that
    probes it also probes the selected one. Ties between identical centroids are broken evenly using
    the points' 64-bit ``hashes``.
    """
    centroid_distances = _dots_to_distances(centroids @ centroids.T)
    n = len(centroids)
    salts = mix64(np.arange(1, n + 1, dtype=np.uint64)) | 1
    n_candidates = min(2 * max_replicas, n)
    list_ids, replica_counts = [], []
    for block in blocks(len(points), 2 * n):
        distances = _dots_to_distances(points[block] @ centroids.T)
        distances += _TIE_BREAK_SCALE * (hashes[block, None] * salts)
        candidates = np.argpartition(distances, range(n_candidates), axis=1)[
            :, :n_candidates
        ]
        distances = np.take_along_axis(distances, candidates, axis=1)
        extra_distances = distances - distances[:, :1]
        selected = extra_distances <= margin * extra_distances[:, -1:]
        for rank in range(1, n_candidates):
            is_close = (
                centroid_distances[candidates[:, :rank], candidates[:, [rank]]]
                <= distances[:, [rank]]
            )
            selected[:, rank] &= ~(selected[:, :rank] & is_close).any(axis=1)
        selected &= selected.cumsum(axis=1) <= max_replicas
        list_ids.append(candidates[selected])
        replica_counts.append(selected.sum(axis=1))
    return Ragged(
        np.concatenate(list_ids), lengths_to_offsets(np.concatenate(replica_counts))
    )


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute ``left[left_rows[i]] @ right[right_rows[i]]``, bit-identical at any position ``i``."""
    batches = blocks(len(left_rows), 64 * left.shape[1])
    return np.concatenate(
        [
            (left[left_rows[batch]] * right[right_rows[batch]]).sum(axis=1)
            for batch in batches
        ]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A graph linking each centroid to its nearest neighbours and those at index offsets 1, 2, 4, ...

    The long-range links keep the graph connected and its diameter logarithmic.
    """

    centroids: np.ndarray
    links: np.ndarray

    @staticmethod
    def over(centroids: np.ndarray, degree: int = 16) -> "CentroidGraph":
        n, degree = len(centroids), min(degree, len(centroids))
        nearest = [
            np.argpartition(-centroids[block] @ centroids.T, degree - 1, axis=1)[
                :, :degree
            ].copy()
            for block in blocks(n, n)
        ]
        long_links = (np.arange(n)[:, None] + 2 ** np.arange(n.bit_length())) % n
        return CentroidGraph(
            centroids, np.hstack([np.concatenate(nearest), long_links])
        )

    def search(
        self,
        points: np.ndarray,
        max_ratio: float,
        list_sizes: np.ndarray,
        min_candidates: int,
    ) -> tuple[Ragged, Ragged]:
        """Return nearby centroids and their distances for each point, nearest first.

        A centroid is kept and expanded if it is at most ``max_ratio`` times as far as the nearest
        one found, or if the ``list_sizes`` of all nearer ones sum to less than ``min_candidates``.
        """
        batches = [
            points[block] for block in blocks(len(points), 16 * len(self.centroids))
        ]
        results = zip(
            *(
                self._search_block(batch, max_ratio, list_sizes, min_candidates)
                for batch in batches
            )
        )
        n_found, nodes, distances = map(np.concatenate, results)
        return Ragged(nodes, lengths_to_offsets(n_found)), Ragged(
            distances, lengths_to_offsets(n_found)
        )

    def _search_block(
        self,
        points: np.ndarray,
        max_ratio: float,
        list_sizes: np.ndarray,
        min_candidates: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the graph for all points at once, encoding visits as ``point * n + centroid``."""
        n = len(self.centroids)
        visited = np.zeros(len(points) * n, bool)
        beam = np.zeros(0, np.int64)
        distances = np.zeros(0)
        frontier = np.arange(len(points)) * n
        while len(frontier):
            visited[frontier] = True
            new_distances = _dots_to_distances(
                paired_dot_products(points, frontier // n, self.centroids, frontier % n)
            )
            n_previous = len(beam)
            beam = np.append(beam, frontier)
            distances = np.append(distances, new_distances)

            order = np.lexsort([distances, beam // n])
            point_offsets = run_offsets(beam[order] // n)
            nearest = point_offsets[:-1].repeat(np.diff(point_offsets))
            cumulative_sizes = lengths_to_offsets(list_sizes[beam[order] % n])[:-1]
            is_near = distances[order] <= max_ratio * distances[order[nearest]]
            order = order[
                is_near
                | (cumulative_sizes - cumulative_sizes[nearest] < min_candidates)
            ]
            beam, distances = beam[order], distances[order]

            rows, nodes = np.divmod(beam[order >= n_previous], n)
            neighbours = (rows[:, None] * n + self.links[nodes]).ravel()
            frontier = np.sort(neighbours[~visited[neighbours]])
            frontier = frontier[run_offsets(frontier)[:-1]]
        return np.bincount(beam // n, minlength=len(points)), beam % n, distances
