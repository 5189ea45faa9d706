"""Locality-sensitive hashing (LSH) for finding similar vectors without comparing all pairs.

Each vector is assigned to the cell (hash bucket) of the random Gaussian direction with the largest dot product
(Eshghi and Rajaram, 2008). A single partition of the sphere may separate two similar vectors, so several independent
partitions are used. The number required grows very slowly with the number of cells.
"""

from __future__ import annotations

import math
from functools import cache
from typing import NamedTuple

import numpy as np

# Longer cell ids concatenate several hashes, each with its own set of directions and at most this many bits.
_BITS_PER_HASH = 8


class LshPartitions(NamedTuple):
    """``count`` independent LSH partitions (hash tables) with ``2 ** bits`` cells each."""

    bits: int
    count: int

    @classmethod
    def enough(cls, bits: int, cosine: float, miss_prob: float) -> LshPartitions:
        """Choose enough partitions to miss a pair at ``cosine`` with probability at most ``miss_prob``.

        Falls back to a single cell if that is cheaper or ``miss_prob`` is 0.
        """
        collision_prob = math.prod(
            _collision_probability(1 << hash_bits, cosine)
            for hash_bits in _choices(bits)
        )
        if not miss_prob or (1 - collision_prob) ** ((1 << bits) - 1) > miss_prob:
            return cls(0, 1)
        return cls(bits, math.ceil(math.log(miss_prob) / math.log1p(-collision_prob)))

    def cells_of(self, unit_vectors: np.ndarray, seed: int) -> np.ndarray:
        """Return a matrix of cell ids with one row per vector and one column per partition."""
        unit_vectors, cells = unit_vectors.astype(np.float32), np.zeros(
            (len(unit_vectors), self.count), np.int64
        )
        rng = np.random.default_rng([seed, self.bits, unit_vectors.shape[1]])
        for partition in range(self.count):
            for bits in _choices(self.bits):
                directions = rng.standard_normal(
                    (unit_vectors.shape[1], 1 << bits), np.float32
                )
                cells[:, partition] = cells[:, partition] << bits | (
                    unit_vectors @ directions
                ).argmax(axis=1)
        return cells


def _choices(bits: int) -> list[int]:
    return [
        min(remaining, _BITS_PER_HASH) for remaining in range(bits, 0, -_BITS_PER_HASH)
    ]


@cache
def _collision_probability(directions: int, cosine: float) -> float:
    """Estimate the probability that two vectors with the given cosine similarity hash to the same cell.

    Their projections onto a direction are correlated normal variables, and they collide when the same direction is
    the argmax for both. The density is integrated numerically over a grid. Ties count as non-collisions and the
    cosine is clipped to what the grid can resolve, so the result is a slight underestimate.
    """
    cosine = min(max(cosine, -0.995), 0.995)
    scores = np.linspace(-5.5, 5.5, 1101)
    joint_pmf = np.exp(
        -(
            scores[:, None] ** 2
            + (scores - cosine * scores[:, None]) ** 2 / (1 - cosine**2)
        )
        / 2
    )
    joint_pmf /= joint_pmf.sum()
    joint_cdf = joint_pmf.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
    return directions * float((joint_pmf[1:, 1:] * joint_cdf ** (directions - 1)).sum())
