"""Fixed-point quantization of embeddings, so that sums are exact and independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seatwright.llm.arrays import to_list_array
from seatwright.llm.frames import slice_batches
from seatwright.operators.frames import aggregate

FINITE_VECTOR_FILTER = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
EXACT_SUM_TYPE = "decimal(38, 0)"

_MAX_ENTRY = 2**50


class Grid(NamedTuple):
    """Quantizes vectors of length ``dimensions`` by mapping each entry ``c`` to ``floor(scale * c) + offset``."""

    dimensions: int
    scale: int
    offset: int = 0

    def points(self, embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the finite vectors of length ``dimensions``, and their quantized integer matrix."""
        lengths = pc.list_value_length(embeddings).fill_null(0).to_numpy()
        row_indices = np.flatnonzero((lengths == self.dimensions) & (lengths > 0))
        entries = (
            embeddings.take(row_indices)
            .flatten()
            .cast(pa.float64())
            .to_numpy(zero_copy_only=False)
        )
        vectors = entries.reshape(len(row_indices), self.dimensions)
        is_finite = np.isfinite(vectors).all(axis=1)
        scaled = np.floor(vectors[is_finite] * self.scale)
        if np.abs(scaled).max(initial=0) > _MAX_ENTRY:
            raise OverflowError(
                f"an entry is too large for exact sums at the scale {self.scale}"
            )
        return row_indices[is_finite], scaled.astype(np.int64) + self.offset


def infer_grid(vectors: DataFrame, scale: int, offset: int = 0) -> Grid:
    """Build a grid for the most common length among the finite ``embedding`` values.

    Ties are broken by the greater length. If there are no finite embeddings, the grid has 0 dimensions.
    """
    length_counts = (
        vectors.filter(FINITE_VECTOR_FILTER)
        .selectExpr("size(embedding) AS length")
        .groupBy("length")
        .count()
    )
    return Grid(
        length_counts.selectExpr(
            "coalesce(max(struct(count, length)).length, 0)"
        ).first()[0],
        scale,
        offset,
    )


def exact_sum(
    vectors: DataFrame, grid: Grid, stats_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``stats_fn`` over batches of quantized vectors. It must return a flat integer array of fixed length.

    Each task emits one such array regardless of its row count, so no vectors are shuffled. The sums are Python integers.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_stats = (
            stats_fn(grid.points(batch["embedding"])[1])
            for batch in slice_batches(batches, "embedding")
        )
        totals = np.atleast_1d(sum(stats.astype(object) for stats in batch_stats))
        yield pa.record_batch(
            [np.arange(len(totals)), pa.array(totals.tolist(), pa.decimal128(38))],
            ["at", "sum"],
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_partition, f"at long, sum {EXACT_SUM_TYPE}"
    )
    totals = (
        aggregate(partial_sums, ["at"], total="try_sum(sum)")
        .toArrow()
        .sort_by("at")["total"]
    )
    if totals.null_count:
        raise OverflowError(f"the sums have over 38 digits at the scale {grid.scale}")
    return np.array(list(map(int, totals.to_pylist())), object)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
