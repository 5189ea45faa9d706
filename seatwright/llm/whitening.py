"""PCA whitening of embeddings, with the covariance matrix derived from variances alone.

By the polarisation identity, Cov(a, b) = (Var(a + b) - Var(a) - Var(b)) / 2. The first pass computes the mean. The
second sums the squares of each centred dimension and of each pairwise sum. Vectors are quantised to an integer grid,
so these sums are exact and free of catastrophic cancellation. Only the final matrix is rounded, once, before the
eigendecomposition. No vectors are shuffled, and the driver holds one value per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatwright.llm.frames import ROW_INDEX_COLUMN, map_rows, slice_batches
from seatwright.llm.grid import (
    EXACT_SUM_TYPE,
    Grid,
    matrix_to_list_array,
    exact_sum,
    infer_grid,
)
from seatwright.operators.frames import aggregate


class Mean(NamedTuple):
    """The exact mean of ``rows`` points, represented as ``whole + remainder / rows`` in each dimension."""

    rows: int
    whole: np.ndarray
    remainder: np.ndarray


class Whitening(NamedTuple):
    """Unit-length principal ``components`` (columns) by descending variance, with their explained variance ratios."""

    grid: Grid
    mean: Mean
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit_whitening(
    vectors: DataFrame,
    components: int | None = None,
    scale: int = 1024,
    offset: int = 0,
) -> Whitening:
    """Fit the top principal ``components`` (all by default) on every valid ``embedding``, quantised at ``scale``.

    A vector is invalid if it is null or empty, has a null or non-finite element, or is not of the most common length.
    Duplicate rows are all counted, and other columns are ignored. Zero-variance directions cannot be whitened and are
    dropped, so fewer than two distinct vectors give no components. Each component's largest-magnitude element is
    positive. Components with equal variance form an arbitrary but deterministic orthonormal basis of their eigenspace.
    """
    grid = infer_grid(vectors, scale, offset)
    if not grid.dimensions:
        return Whitening(
            grid,
            Mean(0, *np.zeros((2, 0), np.int64)),
            np.zeros((0, 0)),
            np.zeros(0),
            np.zeros(0),
        )
    mean = compute_exact_mean(vectors, grid)
    covariance = (
        compute_scaled_covariance(vectors, grid, mean) / mean.rows**2
    ).astype(float)
    variances, eigenvectors = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(
        variances > variances[-1] * grid.dimensions * np.finfo(float).eps
    )[::-1][:components]
    eigenvectors = eigenvectors[:, top_indices]
    variances = variances[top_indices]
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(top_indices))]
    )
    return Whitening(
        grid, mean, eigenvectors * signs, variances, variances / covariance.trace()
    )


def whiten(
    vectors: DataFrame, model: Whitening, keep: Sequence[str] | None = None
) -> DataFrame:
    """Project every valid ``embedding`` onto the model's components and scale to unit variance, without a shuffle.

    Returns the ``keep`` columns (all by default) plus the following, which replace any columns of the same name:
    ``whitened``, one coordinate per component, and ``deviation``, the exact squared distance from the mean in grid
    units, multiplied by the squared training row count. Rows without a valid vector are dropped. Null ids and
    duplicate rows are preserved, and empty input gives empty output.
    """
    schema = f"whitened array<double>, deviation {EXACT_SUM_TYPE}"
    return map_rows(
        vectors, partial(_project, model=model), schema, keep, ["embedding"]
    )


def compute_exact_mean(vectors: DataFrame, grid: Grid) -> Mean:
    totals = exact_sum(
        vectors,
        grid,
        lambda points: np.append(len(points), _upcast_if_overflow(points).sum(axis=0)),
    )
    num_rows, sums = totals[0], totals[1:]
    return Mean(
        num_rows,
        (sums // num_rows).astype(np.int64),
        (sums % num_rows).astype(np.int64),
    )


def compute_scaled_covariance(vectors: DataFrame, grid: Grid, mean: Mean) -> np.ndarray:
    """Return the covariance matrix multiplied by the squared row count, as Python integers.

    Tasks centre on the integer part of the mean to keep values small; the driver then corrects for the remainder.
    """
    sum_squares = exact_sum(
        vectors,
        grid,
        lambda points: _sums_of_squares(_upcast_if_overflow(points - mean.whole)),
    )
    i, j = np.triu_indices(grid.dimensions, 1)
    remainder = mean.remainder.astype(object)
    variances = (
        mean.rows * sum_squares - np.append(remainder, remainder[i] + remainder[j]) ** 2
    )
    dim_variances, pair_variances = np.split(variances, [grid.dimensions])
    covariance = np.diag(dim_variances)
    covariance[i, j] = covariance[j, i] = (
        pair_variances - dim_variances[i] - dim_variances[j]
    ) // 2
    return covariance


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of the ``whitened`` column and the identity."""
    elements_df = whitened_df.selectExpr("posexplode(whitened) AS (at, value)")
    mean = _collect_ordered_values(aggregate(elements_df, ["at"], value="avg(value)"))
    if not len(mean):
        return 0.0

    def sum_outer_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products, num_rows = np.zeros(len(mean) ** 2), 0
        for batch in slice_batches(batches, "whitened"):
            centred = (
                batch["whitened"].flatten().to_numpy().reshape(len(batch), -1) - mean
            )
            products = products + (centred.T @ centred).ravel()
            num_rows = num_rows + len(batch)
        yield pa.record_batch(
            [np.arange(len(products)), products, np.full(len(products), num_rows)],
            ["at", "sum", "n"],
        )

    partial_sums_df = whitened_df.select("whitened").mapInArrow(
        sum_outer_products, "at long, sum double, n long"
    )
    covariance = _collect_ordered_values(
        aggregate(partial_sums_df, ["at"], value="sum(sum) / sum(n)")
    )
    return float(np.abs(covariance - np.eye(len(mean)).ravel()).max())


def _collect_ordered_values(df: DataFrame) -> np.ndarray:
    return df.toArrow().sort_by("at")["value"].to_numpy()


def _upcast_if_overflow(points: np.ndarray, factor: int = 0) -> np.ndarray:
    """Upcast to Python integers if sums of squares, or of products with ``factor``, could overflow int64."""
    max_pair_sum = 2 * int(np.abs(points).max(initial=0))
    return (
        points
        if max(points.shape) * max_pair_sum * max(max_pair_sum, factor) < 2**63
        else points.astype(object)
    )


def _sums_of_squares(centred: np.ndarray) -> np.ndarray:
    """Return the sum of squares of each dimension, then of each pairwise sum in ``triu_indices`` order."""
    by_dimension = np.ascontiguousarray(centred.T)
    pair_sums = (
        by_dimension[i] + by_dimension[i + 1 :] for i in range(len(by_dimension) - 1)
    )
    return np.concatenate(
        [_squared_row_norms(by_dimension), *map(_squared_row_norms, pair_sums)]
    )


def _squared_row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _project(batch: pa.RecordBatch, model: Whitening) -> dict:
    valid_rows, points = model.grid.points(batch["embedding"])
    num_rows, mean_floor, remainder = model.mean
    whitened = (points - mean_floor - remainder / max(num_rows, 1)) @ (
        model.components / np.sqrt(model.variances)
    )
    centred = _upcast_if_overflow(points - mean_floor, num_rows)
    squared_norms = _squared_row_norms(centred).astype(object)
    cross_terms = (centred @ remainder).astype(object)
    deviation = (
        num_rows**2 * squared_norms
        - 2 * num_rows * cross_terms
        + sum(remainder.astype(object) ** 2)
    )
    return {
        ROW_INDEX_COLUMN: valid_rows,
        "whitened": matrix_to_list_array(whitened),
        "deviation": deviation.tolist(),
    }
