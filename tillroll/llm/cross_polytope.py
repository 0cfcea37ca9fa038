"""Cross-polytope LSH, based on Andoni et al., "Practical and Optimal LSH for Angular Distance".

A unit vector is randomly rotated and hashed to the nearest signed axis. Three rounds of random sign
flips and a fast Hadamard transform approximate a random rotation. A bucket ID concatenates the axis
indices of several rotations, the last of which may use only a subset of its dimensions.
"""

import numpy as np

_ROTATION_ROUNDS = 3


class CrossPolytopeTables:
    """``tables`` independent hash tables of ``2**bits`` buckets, with globally unique IDs."""

    def __init__(self, dimension: int, bits: int, tables: int, seed: int):
        self.dimension = dimension
        self.bits = bits
        self.tables = tables
        self._width = 1 << (dimension - 1).bit_length()
        max_bits = self._width.bit_length()
        self._axis_bits = [
            min(max_bits, bits - offset) for offset in range(0, bits, max_bits)
        ]
        shape = (tables, len(self._axis_bits), _ROTATION_ROUNDS, self._width, 1)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the ``probes`` nearest buckets per vector and table, the vector's own first."""
        # Scale by the largest component first so that squaring cannot overflow.
        scaled = vectors.T / np.abs(vectors).max(axis=1, initial=np.finfo(float).tiny)
        unit_vectors = np.zeros((self._width, len(vectors)))
        unit_vectors[: self.dimension] = scaled / np.linalg.norm(scaled, axis=0).clip(
            min=1
        )
        return np.stack(
            [self._probe(unit_vectors, table, probes) for table in range(self.tables)],
            axis=1,
        )

    def _probe(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return one table's top buckets, ranked by the sum of the projections onto their axes."""
        buckets = np.full((unit_vectors.shape[1], 1), table, np.int64)
        scores = np.zeros(buckets.shape)
        for bits, round_signs in zip(self._axis_bits, self._signs[table], strict=True):
            rotated = unit_vectors
            for signs in round_signs:
                rotated = hadamard_transform(rotated * signs)
            truncated = rotated[: 1 << (bits - 1)].T
            projections = np.hstack([truncated, -truncated])
            axes = _top_k_indices(projections, probes)
            # Prune: the i-th best bucket with the j-th best axis ranks below i * j - 1 other pairs.
            min_ranks = np.outer(
                np.arange(buckets.shape[1]) + 1, np.arange(axes.shape[1]) + 1
            )
            i, j = np.nonzero(min_ranks <= probes)
            candidate_scores = (
                scores[:, i] + np.take_along_axis(projections, axes, axis=1)[:, j]
            )
            best = _top_k_indices(candidate_scores, probes)
            buckets = np.take_along_axis(
                buckets[:, i] << bits | axes[:, j], best, axis=1
            )
            scores = np.take_along_axis(candidate_scores, best, axis=1)
        return buckets


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    width = len(columns)
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, -1) / np.sqrt(width)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return values.argmax(axis=1, keepdims=True)
    return np.argsort(-values, axis=1, kind="stable")[:, :k]
