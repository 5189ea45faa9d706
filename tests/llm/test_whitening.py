"""The covariance derived from variances is exact, and whitened vectors match a NumPy reference implementation."""

import numpy as np
import pytest

from seatwright.llm import queries
from seatwright.llm.grid import infer_grid
from seatwright.llm.whitening import (
    compute_exact_mean,
    fit_whitening,
    identity_error,
    compute_scaled_covariance,
    whiten,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_invalid_vectors,
    create_vectors_df,
    with_conflicting_columns,
)


def make_correlated_matrix(num_rows, dimensions, scale=1.0, mean=0.0):
    rng = np.random.default_rng(num_rows)
    return mean + scale * rng.normal(size=(num_rows, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )


def matrix_to_df(spark, matrix, *extra_rows):
    return create_vectors_df(
        spark,
        [
            *((vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())),
            *extra_rows,
        ],
        "double",
    )


def compute_scaled_deviations(matrix):
    """Return n * x - sum(x) for the n quantized vectors, using Python integers to avoid overflow."""
    quantized = np.floor(1024 * matrix).astype(np.int64).astype(object) + 100_000
    return len(quantized) * quantized - quantized.sum(axis=0)


def reference_whiten(matrix, components):
    centred = (compute_scaled_deviations(matrix) / len(matrix)).astype(float)
    scores, singular_values, _ = np.linalg.svd(centred, full_matrices=False)
    return (
        scores[:, :components] * np.sqrt(len(matrix)),
        singular_values[:components] ** 2 / (singular_values**2).sum(),
    )


@pytest.mark.parametrize("spread, centre", [(1.0, 0.0), (0.01, -1e9), (1e9, 0.0)])
def test_covariance_from_variance_differences_is_exact(spark, spread, centre):
    matrix = make_correlated_matrix(301, 7, spread, centre)
    vectors_df = matrix_to_df(spark, matrix).repartition(5)
    grid = infer_grid(vectors_df, 1024, 100_000)
    deviations = compute_scaled_deviations(matrix)
    covariance = compute_scaled_covariance(
        vectors_df, grid, compute_exact_mean(vectors_df, grid)
    )
    assert (len(matrix) * covariance == deviations.T @ deviations).all()
    actual = whiten(vectors_df, fit_whitening(vectors_df)).orderBy("vec_id").collect()
    assert [row.deviation for row in actual] == (deviations**2).sum(axis=1).tolist()


def test_drops_invalid_vectors_and_keeps_duplicates(spark):
    matrix = make_correlated_matrix(40, 5)
    duplicate_rows = [(0, matrix[0].tolist(), 0), (None, matrix[1].tolist(), None)]
    vectors_df = with_conflicting_columns(
        matrix_to_df(spark, matrix, *duplicate_rows, *make_invalid_vectors(5))
    )
    vectors_df = vectors_df.selectExpr("*", "'mine' AS Whitened", "'mine' AS deviation")
    whitened_df = whiten(vectors_df, fit_whitening(vectors_df, 3))
    actual = np.array([row.whitened for row in whitened_df.collect()])
    assert np.abs(actual) == pytest.approx(
        np.abs(reference_whiten(np.vstack([matrix, matrix[:2]]), 3)[0])
    )
    assert collect_row_counts(whitened_df, "length", "`a.b`") == {("mine", "mine"): 42}


def test_whitens_equal_variances_and_drops_zero_variance_components(spark):
    low_rank_matrix = np.array(
        [[1.0, 0, 1, 5], [-1, 0, -1, 5], [1, 0, -1, 5], [-1, 0, 1, 5]]
    )
    model = fit_whitening(matrix_to_df(spark, low_rank_matrix))
    assert model.explained == pytest.approx([0.5, 0.5])
    assert identity_error(whiten(matrix_to_df(spark, low_rank_matrix), model)) < 1e-12
    assert identity_error(
        whiten(matrix_to_df(spark, 2 * low_rank_matrix + 1), model)
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    "rows", [[], make_invalid_vectors(1), [(1, [0.5, 2.0], 0)] * 3]
)
def test_zero_variance_input_has_no_components(spark, tmp_path, rows):
    create_vectors_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_on_sample_data(spark, data_dir):
    input_rows = (
        queries.table(spark, data_dir("sf0.01"), "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    matrix = np.array([row.embedding for row in input_rows])
    table = (
        queries.whitened_embeddings(spark, data_dir("sf0.01"))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: np.reshape(values, (len(input_rows), 8))
        for name, values in table.to_pydict().items()
    }
    whitened, explained = reference_whiten(matrix, 8)
    assert (actual["vec_id"].T == [row.vec_id for row in input_rows]).all() and (
        actual["component"] == range(1, 9)
    ).all()
    assert (actual["n"] == len(input_rows)).all() and (
        actual["deviation"].T == (compute_scaled_deviations(matrix) ** 2).sum(1)
    ).all()
    assert actual["whitened"] * np.sign(
        actual["whitened"][0] * whitened[0]
    ) == pytest.approx(whitened, abs=1e-9)
    assert (
        np.allclose(actual["explained"], explained, rtol=1e-12)
        and (actual["identity_error"] < 1e-12).all()
    )
