"""Dense cores of large near-duplicate clusters, whose vectors can be linked without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of a centroid are within the threshold angle
of each other.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

NO_CORE = -1

# Minimum number of sampled vectors for a cluster to get a centroid.
_MIN_CLUSTER_SIZE = 4
# Margin well above cosine rounding error, so that no pair in a core falls below the similarity threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Cores:
    """Unit-length centroids by vector dimension, and the minimum cosine similarity to a centroid for membership."""

    centres: Mapping[int, np.ndarray]
    member_cosine: float

    @classmethod
    def around_crowds(cls, samples: Iterable[np.ndarray], min_cosine: float) -> "Cores":
        """Build a core around each cluster centroid in ``samples``, which holds one matrix per vector dimension."""
        centroids = {
            sample.shape[1]: _find_cluster_centroids(_l2_normalize(sample), min_cosine)
            for sample in samples
        }
        half_angle = math.acos(min_cosine) / 2
        return cls(
            {dim: _l2_normalize(means) for dim, means in centroids.items() if means},
            math.cos(half_angle) + _EPSILON,
        )

    def of(self, matrix: np.ndarray) -> np.ndarray:
        """Return the index of the first core containing each row, or ``NO_CORE`` if there is none."""
        if matrix.shape[1] not in self.centres:
            return np.full(len(matrix), NO_CORE, np.int32)
        is_member = (
            _l2_normalize(matrix) @ self.centres[matrix.shape[1]].T
            >= self.member_cosine
        )
        return np.where(
            is_member.any(axis=1), is_member.argmax(axis=1), NO_CORE
        ).astype(np.int32)


def _find_cluster_centroids(
    unit_vectors: np.ndarray, min_cosine: float
) -> list[np.ndarray]:
    """Greedily cluster vectors with their unassigned neighbours, highest degree first, and return the centroids."""
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    is_unassigned = np.ones(len(unit_vectors), bool)
    centroids = []
    for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        cluster_mask = adjacency[row] & is_unassigned
        if is_unassigned[row] and cluster_mask.sum() >= _MIN_CLUSTER_SIZE:
            centroids.append(unit_vectors[cluster_mask].mean(axis=0))
            is_unassigned &= ~cluster_mask
    return centroids


def _l2_normalize(vectors: np.ndarray | list[np.ndarray]) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
