"""Tests that product quantization codes from the bitmask index match a brute-force nearest-centroid search."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from seatwright.llm import queries
from seatwright.llm.slicing import SliceIndex
from seatwright.llm.vector_codes import decode_vectors, encode_vectors, fit_codebooks
from tests.llm.corpora import (
    collect_row_counts,
    make_invalid_vectors,
    create_vectors_df,
    with_conflicting_columns,
)


def all_distances(points, entries):
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def expected_codes(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    subspaces = np.split(
        np.floor(
            4096 * np.array([row[1] for row in rows], np.float32).astype(float)
        ).astype(int),
        8,
        1,
    )
    codebooks = [subvectors[:16].copy() for subvectors in subspaces]
    for subvectors, codebook in [*zip(subspaces, codebooks)] * 6:
        nearest = all_distances(subvectors, codebook).argmin(axis=1)
        for centroid_id in set(nearest):
            codebook[centroid_id] = (
                subvectors[nearest == centroid_id].sum(axis=0)
                // (nearest == centroid_id).sum()
            )
    distances = np.array(list(map(all_distances, subspaces, codebooks)))
    codes = distances.argmin(axis=2).T.tolist()
    errors = distances.min(axis=2).sum(axis=0).tolist()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    encoded_rows = zip(rows, codes, errors)
    return Counter(
        (row[0], bytes(code).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in encoded_rows
    )


@pytest.mark.parametrize(
    "entries, width, reach",
    [(1, 1, 9), (16, 8, 2), (16, 8, 999), (64, 2, 4), (200, 3, 2**28)],
)
def test_finds_nearest_centroid_and_breaks_ties_by_lowest_index(entries, width, reach):
    codebook, points = np.split(
        np.random.default_rng(entries).integers(
            -reach, reach, (entries + 3_000, width)
        ),
        [entries],
    )
    nearest, distance = SliceIndex(codebook).nearest(points)
    assert (nearest == all_distances(points, codebook).argmin(axis=1)).all()
    assert (distance == all_distances(points, codebook).min(axis=1)).all()


def test_candidates_match_centroids_in_bounding_hypercube():
    codebook, points = np.split(
        np.random.default_rng(0).integers(-50, 50, (400, 3)), [100]
    )
    masks = SliceIndex(codebook).candidates(points, np.full(len(points), 20**2))
    is_candidate = np.unpackbits(
        masks.view(np.uint8), axis=1, count=100, bitorder="little"
    )
    assert (
        is_candidate == (np.abs(points[:, None] - codebook) <= 20).all(axis=2)
    ).all()


@pytest.mark.parametrize("count", [5, 300])
def test_query_on_edge_case_rows(crowded_spark, tmp_path, count):
    points = np.random.default_rng(count).integers(-3, 3, (count, 16)) / 7
    rows = [
        (count - n, point, [None, 0, 0, 1][n % 4])
        for n, point in enumerate(points.tolist())
    ]
    rows += [rows[-1], rows[-1], (2, rows[0][1], 7), (None, rows[1][1], None)]
    vectors_df = with_conflicting_columns(
        create_vectors_df(crowded_spark, rows + make_invalid_vectors(16, first_id=-9))
    )
    vectors_df.selectExpr("*", "1 AS code", "1 AS rows").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert collect_row_counts(
        queries.compressed_vectors(crowded_spark, str(tmp_path))
    ) == expected_codes(rows)


def test_reported_error_matches_reconstruction_error_with_uneven_subvectors(spark):
    points = np.random.default_rng(1).normal(size=(400, 7)).astype(np.float32)
    vectors_df = with_conflicting_columns(
        create_vectors_df(
            spark, [(n, point, 0) for n, point in enumerate(points.tolist())]
        )
    )
    codebooks = fit_codebooks(vectors_df, parts=3, entries=100, rounds=2, scale=64)
    decoded = (
        decode_vectors(encode_vectors(vectors_df, codebooks), codebooks)
        .orderBy("vec_id")
        .collect()
    )
    residuals = np.floor(64 * np.array([row.embedding for row in decoded])) - np.floor(
        64 * points
    )
    assert [row.error for row in decoded] == (residuals**2).sum(axis=1).tolist()
    assert {(len(row.code), row["a.b"]) for row in decoded} == {(3, "mine")}


@pytest.mark.parametrize("rows", [[], make_invalid_vectors(1)])
def test_no_valid_vectors_returns_empty_result(spark, tmp_path, rows):
    create_vectors_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.compressed_vectors(spark, str(tmp_path)).collect() == []


def test_query_on_sample_data(spark, data_dir):
    rows = (
        queries.table(spark, data_dir("sf0.01"), "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert collect_row_counts(
        queries.compressed_vectors(spark, data_dir("sf0.01"))
    ) == expected_codes(rows)
