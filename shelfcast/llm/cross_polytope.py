"""Cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al., 2015).

Each vector is randomly rotated and hashed to the nearest cross-polytope vertex: the signed axis of
its largest absolute coordinate. Three rounds of random sign flips and a fast Hadamard transform
approximate a rotation. A table's bucket key combines the vertices from several rotations.
Multiprobe also assigns a vector to its next-closest buckets, so fewer rotations are needed.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from shelfcast.llm.arrays import splitmix64

# Shorter vectors are padded to this length, below which the transforms mix poorly.
MIN_WIDTH = 32

N_TRIAL_PAIRS = 4000


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in log2(length) steps."""
    length = len(columns)
    for _ in range(length.bit_length() - 1):
        even, odd = columns[0::2], columns[1::2]
        columns = np.concatenate([even + odd, even - odd])
    return columns * length**-0.5


@dataclass(frozen=True)
class CrossPolytopeHash:
    dimension: int
    n_rotations: int
    n_probes: int
    n_tables: int
    seed: int

    @classmethod
    def for_recall(
        cls,
        dimension: int,
        n_rows: int,
        threshold: float,
        recall: float,
        n_probes: int,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Tune rotations to limit random collisions among `n_rows`, and tables to reach `recall`.

        Per-table recall is estimated on synthetic pairs whose cosine similarity equals `threshold`.
        """
        hasher = cls(dimension, 1, n_probes, 1, seed)
        while True:
            miss_rate = 1 - hasher._trial_recall(threshold)
            n_tables = math.ceil(math.log1p(-recall) / math.log(miss_rate))
            if (
                n_rows * n_tables * n_probes**2
                <= (2 * hasher.width) ** hasher.n_rotations
            ):
                return replace(hasher, n_tables=n_tables)
            hasher = replace(hasher, n_rotations=hasher.n_rotations + 1)

    @property
    def width(self) -> int:
        return max(MIN_WIDTH, 1 << (self.dimension - 1).bit_length())

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the top `n_probes` bucket hashes per table for each row of `vectors`."""
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: self.dimension] = vectors.T
        return np.hstack(
            [self._probe(columns, table_id) for table_id in range(self.n_tables)]
        )

    def _probe(self, columns: np.ndarray, table_id: int) -> np.ndarray:
        """Select buckets by beam search. A vertex's cost is its squared gap to the nearest one."""
        rng = np.random.default_rng([self.seed, table_id])
        size = columns.shape[1]
        hashes = splitmix64(np.full((size, 1), table_id))
        costs = np.zeros((size, 1), np.float32)
        for _ in range(self.n_rotations):
            rotated = columns
            for signs in rng.choice(np.float32([-1, 1]), (3, self.width, 1)):
                rotated = hadamard(rotated * signs)
            vertices, gaps = self._nearest_vertices(np.ascontiguousarray(rotated.T))
            hashes = (hashes[:, :, None] + vertices[:, None, :]).reshape(size, -1)
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(size, -1)
            top_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            hashes = splitmix64(np.take_along_axis(hashes, top_indices, axis=1))
            costs = np.take_along_axis(costs, top_indices, axis=1)
        return hashes

    def _nearest_vertices(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        magnitudes, axes = np.abs(rotated), []
        for _ in range(self.n_probes):
            axes.append(magnitudes.argmax(axis=1))
            magnitudes[np.arange(len(magnitudes)), axes[-1]] = -1
        axes = np.column_stack(axes)
        coords = np.take_along_axis(rotated, axes, axis=1)
        return 2 * axes + (coords < 0), np.abs(coords[:, :1]) - np.abs(coords)

    def _trial_recall(self, cosine: float) -> float:
        hasher = replace(self, dimension=self.width)
        trials = np.random.default_rng(self.seed).normal(
            size=(N_TRIAL_PAIRS, self.width, 2)
        )
        left, orthogonal = np.linalg.qr(trials).Q.transpose(2, 0, 1)
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        collisions = (
            hasher.buckets(left)[:, :, None] == hasher.buckets(right)[:, None, :]
        )
        return (collisions.any(axis=(1, 2)).sum() + 1) / (N_TRIAL_PAIRS + 2)
