"""In-memory components of the nearest-neighbour index: balanced clustering and a centroid search graph."""

from dataclasses import dataclass

import numpy as np

_REFINEMENT_ITERATIONS = 6

# Number of nearest centroids considered when replicating a vector to additional posting lists.
_REPLICA_CANDIDATES = 12

_NEAREST_EDGES = 12
_EXPANSION_BATCH_SIZE = 16


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids of equal-sized clusters by bisecting k-means. Nearby centroids get nearby indices."""
    if num_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(_REFINEMENT_ITERATIONS):
        lower, upper = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    splits = (lower, num_clusters // 2), (upper, num_clusters - num_clusters // 2)
    return np.vstack([fit_balanced_centroids(subset, k, rng) for subset, k in splits])


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between points and centroids."""
    squared_norms = np.square(points).sum(axis=1, keepdims=True) + np.square(
        centroids
    ).sum(axis=1)
    return np.maximum(squared_norms - 2 * points @ centroids.T, 0)


def assign_posting_lists(
    points: np.ndarray, centroids: np.ndarray, replicas: int, slack: float
) -> np.ndarray:
    """Assign each point to at most ``replicas`` posting lists, padding the result with -1.

    A point is assigned to its nearest centroid and to others within ``1 + slack`` times that distance. A centroid
    much closer to an already assigned one than to the point is skipped, since searches probe both lists anyway.
    """
    nearest, distances = _select_k_nearest(
        squared_distances(points, centroids), _REPLICA_CANDIDATES
    )
    list_ids = np.full((len(points), replicas), -1)
    list_ids[:, 0], num_assigned = nearest[:, 0], np.ones(len(points), int)
    for candidate, distance in zip(nearest.T[1:], distances.T[1:]):
        rows = np.flatnonzero(
            (num_assigned < replicas) & (distance <= (1 + slack) ** 2 * distances[:, 0])
        )
        centroid_distances = np.square(
            centroids[list_ids[rows]] - centroids[candidate[rows], None]
        ).sum(axis=2)
        rows = rows[
            (
                (list_ids[rows] < 0) | (9 * centroid_distances > distance[rows, None])
            ).all(axis=1)
        ]
        list_ids[rows, num_assigned[rows]] = candidate[rows]
        num_assigned[rows] += 1
    return list_ids


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph of centroids, with skip edges at index offsets 1, 2, 4, ... to keep it connected."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build the graph with nearest-neighbour and skip edges for each centroid."""
        blocks = np.array_split(centroids, len(centroids) // 512 + 1)
        nearest = np.vstack(
            [
                _select_k_nearest(
                    squared_distances(block, centroids), _NEAREST_EDGES + 1
                )[0]
                for block in blocks
            ]
        )
        strides = 1 << np.arange(len(centroids).bit_length())
        return cls(
            centroids,
            np.hstack(
                [
                    nearest[:, 1:],
                    (np.arange(len(centroids))[:, None] + strides) % len(centroids),
                ]
            ),
        )

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` nearest centroids found by batched best-first search, with squared distances."""
        beam_width = min(beam_width, len(self.centroids))
        rows = np.arange(len(points))[:, None]
        visited = np.zeros((len(points), len(self.centroids)), bool)
        beam, distances = np.zeros((len(points), beam_width), int), np.full(
            (len(points), beam_width), np.inf
        )
        unexpanded, candidates = np.zeros(beam.shape, bool), beam[:, :1]
        while True:
            is_new = ~visited[rows, candidates] & (np.diff(candidates, prepend=-1) != 0)
            visited[rows, candidates] = True
            new_distances = np.full(candidates.shape, np.inf)
            new_distances[is_new] = np.square(
                self.centroids[candidates[is_new]] - points[np.nonzero(is_new)[0]]
            ).sum(axis=1)

            combined = [
                np.hstack(pair)
                for pair in (
                    (beam, candidates),
                    (distances, new_distances),
                    (unexpanded, is_new),
                )
            ]
            top_indices = np.argsort(combined[1], kind="stable")[:, :beam_width]
            beam, distances, unexpanded = (
                values[rows, top_indices] for values in combined
            )
            if not unexpanded.any():
                return beam, distances
            to_expand = np.argsort(~unexpanded, kind="stable")[
                :, :_EXPANSION_BATCH_SIZE
            ]
            unexpanded[rows, to_expand] = False
            candidates = np.sort(
                self.edges[beam[rows, to_expand]].reshape(len(points), -1)
            )


def _select_k_nearest(distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of the ``k`` smallest distances in each row, nearest first."""
    k = min(k, distances.shape[1])
    columns = np.sort(np.argpartition(distances, k - 1)[:, :k])
    columns = np.take_along_axis(
        columns, np.argsort(np.take_along_axis(distances, columns, 1), kind="stable"), 1
    )
    return columns, np.take_along_axis(distances, columns, 1)
