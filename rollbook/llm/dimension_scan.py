"""Scan vectors a few dimensions at a time, pruning distant candidates early.

After a random rotation, the first d of D coordinates account for about d / D of any squared
distance. A partial distance well above that fraction of the distance threshold therefore rejects
the hypothesis that the candidate is a near neighbor. See Gao and Long, "High-dimensional
approximate nearest neighbor search: with reliable and efficient distance comparison operations"
(SIGMOD 2023).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# While more than this fraction of pairs remains, a dense matrix product is faster than indexing.
DENSE_FRACTION = 1 / 16

# Tolerance for rounding error in single-precision distances between unit vectors.
ROUNDING_TOLERANCE = 1e-5


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(l2_norms(vectors), np.finfo(float).tiny)[:, None]


@dataclass(frozen=True)
class RotatedSpace:
    """A randomly rotated space that reduces inner product search to nearest neighbor search.

    Stored vectors are divided by the maximum norm, `longest`, and augmented to unit length with an
    extra coordinate. Queries are normalized and have 0 in that coordinate. `significance` is the
    hypothesis test's margin: a larger value prunes fewer candidates and improves recall.
    """

    longest: float
    rotation: np.ndarray
    block_width: int
    significance: float

    @classmethod
    def random(
        cls,
        dimension: int,
        max_norm: float,
        block_width: int,
        significance: float,
        seed: int,
    ) -> "RotatedSpace":
        gaussian = np.random.default_rng(seed).normal(
            size=(dimension + 1, dimension + 1)
        )
        return cls(max_norm, np.linalg.qr(gaussian).Q, block_width, significance)

    @property
    def dimension(self) -> int:
        """The vector dimension before augmentation."""
        return len(self.rotation) - 1

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Convert vectors to their storage format: one matrix per block of coordinates."""
        scaled = vectors / self.longest
        return self._blocks(scaled, np.sqrt(np.maximum(1 - l2_norms(scaled) ** 2, 0)))

    def survivors(
        self, blocks: Sequence[np.ndarray], queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) index pairs not pruned by the query's minimum score."""
        cutoffs = 2 - 2 * min_scores / (l2_norms(queries) * self.longest)
        probes = self._blocks(l2_normalize(queries), np.zeros(len(queries)))
        n_dims = np.cumsum([block.shape[1] for block in blocks])
        fractions = np.minimum(
            n_dims / n_dims[-1] * (1 + self.significance / np.sqrt(n_dims)) ** 2, 1
        )
        steps = zip(
            probes,
            blocks,
            np.outer(fractions, cutoffs) + ROUNDING_TOLERANCE,
            strict=True,
        )

        distances = np.zeros((len(queries), len(blocks[0])), np.float32)
        is_active = np.ones(distances.shape, bool)
        for probe, block, limits in steps:
            distances += (probe**2).sum(axis=1)[:, None] + (block**2).sum(axis=1)
            distances -= 2 * probe @ block.T
            is_active &= distances <= limits[:, None]
            if np.count_nonzero(is_active) < DENSE_FRACTION * is_active.size:
                break

        query_idx, cand_idx = np.nonzero(is_active)
        distances = distances[is_active]
        for probe, block, limits in steps:
            distances += ((probe[query_idx] - block[cand_idx]) ** 2).sum(axis=1)
            keep = distances <= limits[query_idx]
            query_idx = query_idx[keep]
            cand_idx = cand_idx[keep]
            distances = distances[keep]
        return query_idx, cand_idx

    def _blocks(
        self, vectors: np.ndarray, extra_coordinate: np.ndarray
    ) -> list[np.ndarray]:
        rotated = np.column_stack([vectors, extra_coordinate]) @ self.rotation
        count = max(1, len(self.rotation) // self.block_width)
        return [
            block.astype(np.float32, order="C")
            for block in np.array_split(rotated, count, 1)
        ]
