"""Test that binary codes give unbiased estimates and that deduplication matches an all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from seatwright.llm import binary_codes, embedding_dedup, queries
from seatwright.llm.cells import LshPartitions
from seatwright.llm.embedding_dedup import embedding_groups
from seatwright.operators.frames import create_summary_df
from tests.llm.corpora import (
    collect_row_counts,
    find_connected_components,
    create_vectors_df,
    with_conflicting_columns,
)


def expected_groups(rows, threshold):
    blocks = {}
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            blocks.setdefault((label, len(vector)), []).append(index)
    edges = []
    for members in blocks.values():
        unit_vectors = np.array(
            [rows[index][1] for index in members], np.float32
        ).astype(float)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        edges += [
            (members[a], members[b])
            for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= threshold)
            if a != b
        ]
    components = find_connected_components(range(len(rows)), edges)
    degree = Counter(a for a, _ in edges)
    expected = Counter()
    for index, (vec_id, _, _) in enumerate(rows):
        component_id = min(
            (
                rows[other][0]
                for other in components[index]
                if rows[other][0] is not None
            ),
            default=None,
        )
        expected[
            vec_id,
            degree[index],
            component_id,
            vec_id is not None and vec_id == component_id,
        ] += 1
    return expected


def make_clustered_vectors():
    """Generate clusters with cosine similarities on both sides of the threshold, plus exact duplicates.

    One cluster holds a third of the rows to simulate skew.
    """
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 48))
    cluster_ids = np.concatenate([rng.integers(60, size=600), np.zeros(300, int)])
    points = centres[cluster_ids] + rng.normal(size=(900, 48)) * rng.uniform(
        0.05, 0.2, (900, 1)
    )
    rows = [
        (n, point.tolist(), n % 7 // 5)
        for n, point in enumerate(points * rng.uniform(0.1, 9, (900, 1)))
    ]
    return rows + [(n, rows[5][1], rows[5][2]) for n in range(1_000, 1_100)]


EDGE_CASE_ROWS = [
    *(
        (n, vector, 0)
        for n, vector in enumerate(
            [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan]] * 2, 2_000
        )
    ),
    *((n, [1.0, -math.inf], 0) for n in (2_020, 2_021)),
    *((n, [3.0, 4.0], None) for n in (2_030, 2_031)),
    *[(2_040, [3.0, 4.0], 0)] * 2,
    (None, [6.0, 8.0], 0),
    (2_041, [3.0, 4.0, 0.0], 0),
    (2_042, [3.0, 4.0, -0.0], 0),
    (2_043, [1e38], 0),
    (2_044, [1e-38], 0),
    (2_045, [-1.0], 0),
    (None, None, None),
]


def make_pair_with_cosine(cosine, dimensions, rng):
    basis = np.linalg.qr(rng.normal(size=(dimensions, 2)))[0].T
    return np.array([basis[0], cosine * basis[0] + math.sqrt(1 - cosine**2) * basis[1]])


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.98])
def test_estimates_are_unbiased_and_within_error_bounds(cosine):
    pair = make_pair_with_cosine(cosine, 32, np.random.default_rng(1))
    errors = []
    for seed in range(1_000):
        rotated = pair @ binary_codes.random_rotation(32, seed)
        codes, factors = binary_codes.encode(rotated[:1])
        errors.append(
            binary_codes.estimate_inner_products(codes, factors, rotated[1:]).item()
            - cosine
        )
        assert (
            abs(errors[-1]) <= binary_codes.error_bound(factors, 32, cosine, 4.0).item()
        )
    assert abs(np.mean(errors)) < 4 * np.std(errors) / math.sqrt(len(errors))


@pytest.mark.parametrize("dimensions", [2, 9, 64])
def test_packed_codes_are_unbiased_and_within_deterministic_bounds(dimensions):
    pair = make_pair_with_cosine(0.9, dimensions, np.random.default_rng(4))
    errors = []
    for seed in range(600):
        codes = binary_codes.unpack(binary_codes.pack(pair, seed))
        rotated = pair @ binary_codes.random_rotation(dimensions, seed)
        assert (np.linalg.norm(codes.rounded - rotated, axis=1) < codes.residuals).all()
        assert binary_codes.candidate_pair_mask(codes, codes, 0.9, math.inf).all()
        errors.append(
            binary_codes.estimate_inner_products(
                codes.signs, codes.factors, codes.rounded
            )[0, 1]
            - 0.9
        )
    assert abs(np.mean(errors)) < 4 * np.std(errors) / math.sqrt(len(errors))


@pytest.mark.parametrize("cells", [300, 20_000])
def test_pairs_at_threshold_collide_using_few_lsh_buckets(cells):
    rng = np.random.default_rng(2)
    unit_vectors = np.concatenate(
        [make_pair_with_cosine(0.98, 64, rng) for _ in range(1_000)]
    )
    buckets = LshPartitions.enough(cells.bit_length(), 0.98, 1e-6).cells_of(
        unit_vectors, 0
    )
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
    assert buckets.shape[1] < 0.05 * cells


def test_billion_vectors_need_few_lsh_partitions():
    assert LshPartitions.enough(22, 0.98, 1e-6).count < 40


@pytest.mark.parametrize("bits, cosine", [(4, 0.98), (12, 0.98), (9, 0.8)])
def test_false_negative_rate_meets_target_without_overprovisioning(bits, cosine):
    rng = np.random.default_rng(3)
    partitions = LshPartitions.enough(bits, cosine, 0.1)
    buckets = partitions.cells_of(
        np.concatenate([make_pair_with_cosine(cosine, 64, rng) for _ in range(4_000)]),
        0,
    )
    assert 0.01 < (buckets[::2] != buckets[1::2]).all(axis=1).mean() < 0.1


@pytest.mark.parametrize("threshold, tile_size", [(0.98, 1024), (0.98, 40), (0.3, 200)])
def test_groups_match_brute_force(crowded_spark, threshold, tile_size):
    rows = make_clustered_vectors() + EDGE_CASE_ROWS
    result_df = embedding_groups(
        with_conflicting_columns(create_vectors_df(crowded_spark, rows)),
        threshold,
        tile_size,
    )
    assert collect_row_counts(result_df) == expected_groups(rows, threshold)


def test_zero_miss_probability_matches_brute_force_on_large_label(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate(
        [
            make_pair_with_cosine(rng.uniform(0.9799, 0.9801), 24, rng)
            for _ in range(1_600)
        ]
    )
    rows = [(n, point.tolist(), 0) for n, point in enumerate(points)]
    assert LshPartitions.enough(30, 0.98, 0) == (0, 1)
    assert collect_row_counts(
        embedding_groups(create_vectors_df(spark, rows), code_deviations=0, miss=0)
    ) == expected_groups(rows, 0.98)


def make_near_duplicates(centre, spread, count, rng):
    return centre + rng.normal(size=(count, len(centre))) * spread / math.sqrt(
        len(centre)
    )


@pytest.mark.parametrize("miss", [0, 1e-6])
def test_linked_separate_and_borderline_clusters_match_brute_force(crowded_spark, miss):
    rng = np.random.default_rng(6)
    x_axis, y_axis = make_pair_with_cosine(0, 32, rng)
    centres = [
        math.cos(angle) * x_axis + math.sin(angle) * y_axis
        for angle in (0, 0.13, 0.33, 0.7)
    ]
    clusters = [make_near_duplicates(centre, 0.015, 150, rng) for centre in centres] + [
        make_near_duplicates(x_axis, 0.19, 60, rng)
    ]
    rows = [(n, point.tolist(), 0) for n, point in enumerate(np.concatenate(clusters))]
    rows += [(n + 1_000, *row) for n, *row in rows[::9]]
    result_df = embedding_groups(
        create_vectors_df(crowded_spark, rows), tile_size=64, miss=miss
    )
    assert collect_row_counts(result_df) == expected_groups(rows, 0.98)


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark, monkeypatch):
    def map_tiles_spy(df, *args):
        input_row_counts.append(df.count())
        return original_map_tiles(df, *args)

    input_row_counts = []
    original_map_tiles = embedding_dedup.map_tiles
    rng = np.random.default_rng(7)
    monkeypatch.setattr(embedding_dedup, "map_tiles", map_tiles_spy)
    points = make_near_duplicates(
        make_pair_with_cosine(0, 32, rng)[0], 0.04, 20_000, rng
    )
    result_df = embedding_groups(
        create_vectors_df(
            spark, [(n, point.tolist(), 0) for n, point in enumerate(points)]
        )
    )
    assert collect_row_counts(result_df, "n_links", "component_id") == {
        (len(points) - 1, 0): len(points)
    }
    assert sum(input_row_counts) <= len(points)


def test_double_precision_vectors_are_not_rounded(spark):
    boundary_cases = [(1, 0.98 + 1e-12, 1), (2, 0.98 - 1e-12, -1)]
    rows = [
        (0, [1e300, 0.0], "a"),
        *((n, [x, sign * math.sqrt(1 - x**2)], "a") for n, x, sign in boundary_cases),
    ]
    result_df = embedding_groups(
        create_summary_df(
            spark, rows, "vec_id long, embedding array<double>, label string"
        )
    )
    assert set(collect_row_counts(result_df)) == {
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    }


def test_empty_input(spark):
    assert embedding_groups(create_vectors_df(spark, [])).count() == 0


def test_query_on_sample_data(spark, data_dir):
    rows = (
        queries.table(spark, data_dir("sf0.01"), "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert collect_row_counts(
        queries.embedding_duplicates(spark, data_dir("sf0.01"))
    ) == expected_groups(rows, 0.98)
