"""Cross-polytope LSH for cosine similarity (Andoni et al., 2015).

Each vector is randomly rotated and hashed to the nearest cross-polytope vertex, given by the index and sign of its
largest-magnitude coordinate. The rotation is three rounds of sign flips and a fast Hadamard transform.
"""

from dataclasses import dataclass, replace
from math import ceil, log, sqrt

import numpy as np

from haulometer.llm.arrays import mix_hash

# Shorter vectors are zero-padded, since Hadamard rounds approximate a random rotation poorly in fewer dimensions.
MIN_WIDTH = 64

_ROUNDS = 3
_CALIBRATION_VALUES = 1 << 19


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n); n must be a power of two."""
    width, count = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, count) / np.float32(sqrt(width))


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multiprobe LSH with ``tables`` hash tables and ``hashes`` vertices per key, for up to ``width`` dimensions."""

    width: int
    hashes: int
    probes: int
    tables: int

    @classmethod
    def tuned(
        cls, width: int, n_vectors: int, cosine: float, recall: float, probes: int
    ) -> "CrossPolytopeHash":
        """Choose a key length that makes random collisions rare and enough tables to reach ``recall`` at ``cosine``.

        After a random rotation only the angle between two vectors matters, so the per-table collision probability
        is estimated on synthetic pairs at exactly that angle and applies to any dataset.
        """
        single_table = cls(width, ceil(log(16 * n_vectors, 2 * width)), probes, 1)
        noise = np.random.default_rng(0).standard_normal(
            (2, max(_CALIBRATION_VALUES // width, 16), width)
        )
        first = noise[0] / np.linalg.norm(noise[0], axis=1, keepdims=True)
        orthogonal = noise[1]
        orthogonal -= first * (first * orthogonal).sum(axis=1, keepdims=True)
        second = cosine * first + sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
            orthogonal, axis=1, keepdims=True
        )

        keys_a = single_table.buckets(first)[:, 0]
        keys_b = single_table.buckets(second)[:, 0]
        hits = ((keys_a == keys_b[:, :1]) | (keys_b == keys_a[:, :1])).any(axis=1)
        return replace(
            single_table,
            tables=ceil(
                log(1 - recall) / log(1 - max(hits.sum(), 1) / (len(hits) + 1))
            ),
        )

    def rotate(self, vectors: np.ndarray, *seed: int) -> np.ndarray:
        """Apply the pseudo-random rotation determined by ``seed`` to each row of ``vectors``."""
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        flips = np.random.default_rng([len(seed), *seed]).integers(
            0, 2, (_ROUNDS, self.width, 1)
        )
        for signs in (2 * flips - 1).astype(np.float32):
            columns = hadamard(columns * signs)
        return columns.T

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return keys indexed by (vector, table, probe). Probe 0 is the primary bucket; the rest rank by likelihood."""
        return np.stack(
            [self._probe(vectors, table) for table in range(self.tables)], axis=1
        ).view(np.int64)

    def sign_bits(self, vectors: np.ndarray, n_bits: int) -> np.ndarray:
        """Return packed sign bits of rotated coordinates. Two vectors differ in about angle / pi of their bits."""
        rotated = np.hstack(
            [self.rotate(vectors, seed) for seed in range(ceil(n_bits / self.width))]
        )
        return np.packbits(rotated[:, :n_bits] > 0, axis=1)

    def _probe(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the lowest-cost probe keys for one table.

        A vertex's cost is its squared gap to the largest coordinate magnitude, which models the negative
        log-probability that a neighbour hashes to it.
        """
        keys = mix_hash(np.full((len(vectors), 1), table << 32 | vectors.shape[1]))
        costs = np.zeros(keys.shape, np.float32)
        for hash_index in range(self.hashes):
            rotated = self.rotate(vectors, table, hash_index)
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            nearest = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (nearest < 0)).astype(np.uint64)
            gaps = np.abs(nearest[:, :1]) - np.abs(nearest)

            keys = mix_hash(keys[:, :, None] + vertices[:, None, :]).reshape(
                len(vectors), -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(
                len(vectors), -1
            )
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best_probes, axis=1)
            costs = np.take_along_axis(costs, best_probes, axis=1)
        return keys
