"""A saved and reloaded model transforms new vectors exactly as the fitted model does."""

import numpy as np
import pytest

from seatwright import InvalidInput
from seatwright.llm.vector_codes import decode_vectors, encode_vectors, fit_codebooks
from seatwright.llm.vector_models import (
    load_codebooks,
    load_whitening,
    save_codebooks,
    save_whitening,
)
from seatwright.llm.whitening import fit_whitening, whiten
from seatwright.operators.frames import create_summary_df


def create_random_vectors_df(spark, num_rows, seed):
    embeddings = [
        *np.random.default_rng(seed).normal(size=(num_rows, 7)).tolist(),
        None,
        [float("nan")] * 7,
    ]
    return create_summary_df(
        spark, enumerate(embeddings), "vec_id long, embedding array<float>"
    ).coalesce(1)


@pytest.mark.parametrize("rows", [60, 0])
def test_loaded_codebooks_match_fitted_codebooks(spark, tmp_path, rows):
    fitted = fit_codebooks(
        create_random_vectors_df(spark, rows, 0), parts=2, entries=5, rounds=1
    )
    path = str(tmp_path / "books")
    save_codebooks(spark, fitted, path)
    models = (fitted, load_codebooks(spark.newSession(), path))
    expected, actual = (
        decode_vectors(
            encode_vectors(create_random_vectors_df(spark, 60, 1), codebooks), codebooks
        ).collect()
        for codebooks in models
    )
    assert expected == actual and len(expected) == rows
    with pytest.raises(InvalidInput):
        load_whitening(spark, path)


@pytest.mark.parametrize("rows", [60, 0])
def test_loaded_whitening_model_matches_fitted_model(spark, tmp_path, rows):
    fitted = fit_whitening(
        create_random_vectors_df(spark, rows, 0), components=3, offset=100_000
    )
    path = str(tmp_path / "model")
    save_whitening(spark, fitted, path)
    models = (fitted, load_whitening(spark.newSession(), path))
    expected, actual = (
        whiten(create_random_vectors_df(spark, 60, 1), model, keep=["vec_id"]).collect()
        for model in models
    )
    assert expected == actual and len(expected) == rows
