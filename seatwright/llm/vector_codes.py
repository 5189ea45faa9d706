"""Product quantisation of embeddings to one byte per subvector (Jégou, Douze and Schmid, 2011).

Vectors are quantised to an integer grid and split into subvectors (``parts``), with one codebook per subspace.
Nearest centroids are found with the bitmask index in :mod:`seatwright.llm.slicing`. Each k-means iteration is one pass
over all vectors in which tasks emit only per-centroid partial sums, so no vectors are sampled or shuffled. The
arithmetic is exact, so codes do not depend on row order, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.llm.arrays import to_binary_array, to_byte_buffer
from seatwright.llm.frames import ROW_INDEX_COLUMN, map_rows
from seatwright.llm.grid import (
    FINITE_VECTOR_FILTER,
    Grid,
    matrix_to_list_array,
    exact_sum,
    infer_grid,
)
from seatwright.llm.slicing import SliceIndex


@dataclass(frozen=True, eq=False)
class Codebooks:
    """One codebook per subspace. ``entries[part, index]`` is a subvector centroid in grid coordinates."""

    grid: Grid
    entries: np.ndarray

    def cut(self, points: np.ndarray) -> np.ndarray:
        """Split points into subvectors of shape (parts, rows, width), zero-padding if they do not divide evenly."""
        parts, _, width = self.entries.shape
        padded = np.pad(points, [(0, 0), (0, parts * width - self.grid.dimensions)])
        if np.square(padded, dtype=float).sum(axis=1).max(initial=0) * parts >= 2**60:
            raise OverflowError(
                f"a vector is too long for exact distances at the scale {self.grid.scale}"
            )
        return np.ascontiguousarray(
            padded.reshape(len(points), parts, width).swapaxes(0, 1)
        )

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid index and squared distance, both of shape (parts, rows)."""
        if not parts.size:
            return tuple(np.zeros((2, len(parts), 0), np.int64))
        return tuple(map(np.array, zip(*map(SliceIndex.nearest, self._indexes, parts))))

    @cached_property
    def _indexes(self) -> list[SliceIndex]:
        return list(map(SliceIndex, self.entries))


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Run k-means on every valid ``embedding``, initialising centroids from those with the smallest ``vec_id``.

    Each iteration assigns every subvector to its nearest centroid, breaking ties by lowest index, and updates each
    centroid to the floor of its cluster mean. Centroids of empty clusters are left unchanged.

    A vector is invalid if it is null or empty, has a null or non-finite element, or is not of the most common length.
    Duplicate rows are all counted, and other columns are ignored. For initialisation, null ids sort last and ties are
    broken by embedding. With fewer vectors than ``entries``, each codebook has one centroid per vector, possibly none.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError(
            "a code needs at least one part, and one byte tells at most 256 entries apart"
        )
    grid = infer_grid(vectors, scale)
    valid_df = vectors.select("vec_id", "embedding").filter(
        f"size(embedding) = {grid.dimensions} AND {FINITE_VECTOR_FILTER}"
    )
    seed_vectors = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()["embedding"]
    )
    empty_codebooks = Codebooks(
        grid, np.zeros((parts, 0, -(-grid.dimensions // parts)), np.int64)
    )
    codebooks = Codebooks(
        grid, empty_codebooks.cut(grid.points(seed_vectors.combine_chunks())[1])
    )
    for _ in range(rounds if len(seed_vectors) else 0):
        codebooks = _update_centroids(vectors, codebooks)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode every valid ``embedding`` without a shuffle.

    Returns the ``keep`` columns (all by default) plus the following, which replace any columns of the same name:
    ``code``, one byte per subvector, and ``error``, the squared reconstruction error in grid units. Rows without a
    valid vector are dropped. Null ids and duplicate rows are preserved, and empty input gives empty output.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        valid_rows, points = codebooks.grid.points(batch["embedding"])
        centroid_ids, distances = codebooks.assign(codebooks.cut(points))
        codes = to_binary_array(
            centroid_ids.T.astype(np.uint8).ravel(),
            np.arange(len(valid_rows) + 1) * len(centroid_ids),
        )
        return {
            ROW_INDEX_COLUMN: valid_rows,
            "code": codes,
            "error": distances.sum(axis=0),
        }

    return map_rows(
        vectors, encode_batch, "code binary, error long", keep, ["embedding"]
    )


def decode_vectors(
    codes: DataFrame, codebooks: Codebooks, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add or replace ``embedding`` with the vector reconstructed from ``code``. Rows with a null code are dropped."""
    grid = codebooks.grid
    part_indices = np.arange(len(codebooks.entries))
    # Dequantise each centroid to the midpoint of its grid cell.
    centroids = ((codebooks.entries + 0.5) / grid.scale).astype(np.float32)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        centroid_ids = to_byte_buffer(batch["code"])[0].reshape(
            len(batch), len(part_indices)
        )
        return {
            "embedding": matrix_to_list_array(
                centroids[part_indices, centroid_ids].reshape(len(batch), -1)[
                    :, : grid.dimensions
                ]
            )
        }

    return map_rows(
        codes.filter("code IS NOT NULL"),
        decode_batch,
        "embedding array<float>",
        keep,
        ["code"],
    )


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    num_parts, num_centroids, width = codebooks.entries.shape

    def compute_partial_sums(points: np.ndarray) -> np.ndarray:
        """Return the count and element-wise sum of the subvectors assigned to each centroid."""
        subvectors = codebooks.cut(points)
        totals = np.zeros((num_parts, 1 + width, num_centroids), np.int64)
        for part, assignments, (counts, *sums) in zip(
            subvectors, codebooks.assign(subvectors)[0], totals
        ):
            counts += np.bincount(assignments, minlength=num_centroids)
            for values, total in zip(part.T, sums):
                np.add.at(total, assignments, values)
        return totals.swapaxes(1, 2).ravel()

    counts, sums = np.split(
        exact_sum(vectors, codebooks.grid, compute_partial_sums).reshape(
            num_parts, num_centroids, -1
        ),
        [1],
        axis=2,
    )
    means = (sums // np.maximum(counts, 1)).astype(np.int64)
    return Codebooks(codebooks.grid, np.where(counts > 0, means, codebooks.entries))
