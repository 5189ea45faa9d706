"""Binary quantization of unit vectors for unbiased inner product estimation (RaBitQ: Gao and Long, 2024).

Each vector is randomly rotated and quantized to its sign bits. Its *correction factor* is its inner product with the
normalized sign vector. The inner product of that sign vector with a rotated query vector, divided by the factor, is
an unbiased estimate of the true inner product, with a known error distribution over the choice of rotation.

The query vector is stochastically rounded to one byte per dimension, which keeps the estimate unbiased. The norm of
the rounding error is also stored, so all bounds hold for the exact vectors without shuffling them with the codes.
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from seatwright.llm.arrays import to_binary_array, to_byte_buffer

_QUANTIZATION_LEVELS = 126
# Added to every residual to absorb floating-point rounding error.
_SAFETY_MARGIN = 1e-6


class QuantizedVectors(NamedTuple):
    """Per-vector packed sign bits, correction factor, rounded vector and norm of the rounding error."""

    signs: np.ndarray
    factors: np.ndarray
    rounded: np.ndarray
    residuals: np.ndarray

    def take(self, indices: np.ndarray) -> QuantizedVectors:
        return QuantizedVectors(*(field[indices] for field in self))


def pack(unit_vectors: np.ndarray, seed: int) -> pa.Array:
    """Encode unit vectors as serialized :class:`QuantizedVectors`, each using 9 bits per dimension plus 12 bytes."""
    num_rows, dimensions = unit_vectors.shape
    rotated = unit_vectors @ random_rotation(dimensions, seed)
    records = np.empty(num_rows, _layout(dimensions))
    records["signs"], records["factor"] = encode(rotated)
    records["step"] = np.abs(rotated).max(axis=1) / _QUANTIZATION_LEVELS
    steps = records["step"][:, None].astype(float)
    dither = np.random.default_rng(seed).random(dimensions)
    records["levels"] = np.floor(rotated / steps + dither)
    records["residual"] = (
        np.linalg.norm(rotated - records["levels"] * steps, axis=1) + _SAFETY_MARGIN
    )
    return to_binary_array(
        records.view(np.uint8), np.arange(num_rows + 1) * records.itemsize
    ).cast(pa.binary())


def unpack(packed: pa.Array) -> QuantizedVectors:
    """Deserialize the output of :func:`pack`. The input must be non-empty and all vectors must have the same dimension."""
    data, offsets = to_byte_buffer(packed)
    records = data.view(_layout((int(offsets[1]) - _layout(0).itemsize) * 8 // 9))
    factors, steps, residuals = (
        records[name].astype(float) for name in ("factor", "step", "residual")
    )
    return QuantizedVectors(
        records["signs"], factors, records["levels"] * steps[:, None], residuals
    )


def candidate_pair_mask(
    codes: QuantizedVectors,
    queries: QuantizedVectors,
    min_cosine: float,
    deviations: float,
) -> np.ndarray:
    """Return a mask of the pairs whose upper confidence bound on cosine similarity is at least ``min_cosine``."""
    margin = error_bound(codes.factors, codes.rounded.shape[1], min_cosine, deviations)
    margin += queries.residuals.max(initial=0) / codes.factors
    return (
        estimate_inner_products(codes.signs, codes.factors, queries.rounded)
        >= (min_cosine - margin)[:, None]
    )


@lru_cache(4)
def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly distributed random orthogonal matrix."""
    q, r = np.linalg.qr(
        np.random.default_rng([seed, dimensions]).normal(size=(dimensions, dimensions))
    )
    return q * np.sign(np.diag(r))


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factor of each rotated unit vector."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(
        rotated.shape[1]
    )


def estimate_inner_products(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Estimate the inner product of each quantized vector (rows) with each rotated unit vector (columns)."""
    dimensions = rotated.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    return (signs / (factors[:, None] * math.sqrt(dimensions))).astype(
        np.float32
    ) @ rotated.astype(np.float32).T


def error_bound(
    factors: np.ndarray, dimensions: int, min_cosine: float, deviations: float
) -> np.ndarray:
    """Bound the underestimation error for pairs with similarity of at least ``min_cosine``.

    The bound fails with probability at most ``exp(-deviations**2 / 2)``. The error is one coordinate of a random unit
    vector in the remaining dimensions, scaled by the sine of the angle between the pair and by the tangent of the
    angle between the vector and its code.
    """
    coordinate_bound = min(1.0, deviations / math.sqrt(max(dimensions - 1, 1)))
    sine = math.sqrt(1 - max(min_cosine, 0) ** 2)
    rounding_error = dimensions * np.finfo(np.float32).eps / factors
    return (
        coordinate_bound * sine * np.sqrt(np.maximum(1 - factors**2, 0)) / factors
        + rounding_error
    )


def _layout(dimensions: int) -> np.dtype:
    scalar_fields = [(name, "<f4") for name in ("factor", "step", "residual")]
    return np.dtype(
        [
            *scalar_fields,
            ("signs", "u1", (-(-dimensions // 8),)),
            ("levels", "i1", (dimensions,)),
        ]
    )
