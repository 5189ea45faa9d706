"""Tests that SimHash fingerprints and groups match a brute-force, all-pairs reference implementation."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from seatwright.llm import queries
from seatwright.llm.bloom import FILTER_WORDS_KEY
from seatwright.llm.graph import MAX_TASK_LINKS_KEY
from seatwright.llm.simhash import (
    best_lane_count,
    find_hamming_links,
    drop_near_duplicates,
    simhash_groups,
)
from seatwright.operators.frames import create_summary_df
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    find_connected_components,
    huge_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

UINT64_MASK = (1 << 64) - 1


def fingerprint(text, shingle_size=3):
    words = split_words((text or "").encode().lower().decode())
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    ]


def expected_groups(rows, shingle_size=3, radius=2):
    fingerprints = [(doc_id, fingerprint(text, shingle_size)) for doc_id, text in rows]
    components = find_connected_components(
        {bits for _, bits in fingerprints},
        find_pairs_within_radius([bits for _, bits in fingerprints], radius),
    )
    return Counter(
        (
            doc_id,
            bits,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in components[bits] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, bits in fingerprints
    )


def make_near_duplicates():
    rows = [
        (
            n,
            generate_text(n % 4, 400).replace(
                generate_text(n, 1, 40) + " ", "changed ", 1
            ),
        )
        for n in range(150)
    ]
    return (
        rows
        + [(n, generate_text(0, 400)) for n in range(200, 300)]
        + make_edge_case_rows()
    )


@pytest.mark.parametrize("size, radius", [(3, 2), (5, 6)])
def test_groups_match_reference(spark, size, radius):
    actual = simhash_groups(
        with_conflicting_columns(create_documents_df(spark, make_near_duplicates())),
        size,
        radius,
    ).collect()
    assert Counter(
        (n, bits & UINT64_MASK, group) for n, bits, group in actual
    ) == expected_groups(make_near_duplicates(), size, radius)


def test_small_tiles_with_distributed_merge_match_reference(crowded_spark):
    crowded_spark.conf.set(MAX_TASK_LINKS_KEY, "0")
    actual = simhash_groups(
        create_documents_df(crowded_spark, make_near_duplicates()), tile_size=1
    ).collect()
    assert Counter(
        (n, bits & UINT64_MASK, group) for n, bits, group in actual
    ) == expected_groups(make_near_duplicates())


@pytest.mark.parametrize(
    "radius, tile_size, lanes",
    [(2, 500, 1), (3, 30, 2), (2, 2, 4), (2, 1, 8), (0, 1, 8), (2, 9, 16)],
)
def test_hamming_links_preserve_components_for_any_lane_count(
    spark, radius, tile_size, lanes
):
    rng = random.Random(lanes)
    fingerprints = {0, -1, 1, -(1 << 63)}
    while len(fingerprints) < 900:
        bits = (
            rng.choice(sorted(fingerprints))
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
        bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.add((bits + (1 << 63) & UINT64_MASK) - (1 << 63))
    links = find_hamming_links(
        create_summary_df(spark, zip(fingerprints), "node long"),
        radius,
        tile_size,
        lanes,
    ).collect()
    assert find_connected_components(fingerprints, links) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_lane_count_increases_with_corpus_size():
    assert [
        best_lane_count(count, 2) for count in (10**3, 2 * 10**4, 10**6, 10**8, 10**11)
    ] == [1, 2, 4, 8, 16]


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_deduplication_keeps_one_row_per_group(crowded_spark, filter_words):
    crowded_spark.conf.set(FILTER_WORDS_KEY, str(filter_words))
    docs_df = with_conflicting_columns(
        create_documents_df(crowded_spark, make_near_duplicates())
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    fingerprints = {fingerprint(text) for _, text in make_near_duplicates()}
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    assert deduplicated_df.columns == docs_df.columns
    actual = [
        (row.doc_id, min(components[fingerprint(row.text)]))
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual) == sorted(
        {
            (min_doc_id, min(components[bits]))
            for _, bits, min_doc_id in expected_groups(make_near_duplicates())
        }
    )


def test_empty_input(spark):
    assert (
        simhash_groups(create_documents_df(spark, [])).count()
        == drop_near_duplicates(create_documents_df(spark, [])).count()
        == 0
    )


def test_large_documents(spark):
    actual = (
        simhash_groups(
            create_documents_df(spark, [(1, huge_text()), (2, f"{huge_text()} more")])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        actual[0].fingerprint & UINT64_MASK == fingerprint(huge_text())
        and actual[1].component_id == 1
    )


def test_query_on_sample_data(spark, data_dir):
    rows = (
        queries.table(spark, data_dir("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (doc_id, f"{bits:016x}", group) for doc_id, bits, group in expected_groups(rows)
    )
    assert (
        collect_row_counts(queries.simhash_duplicates(spark, data_dir("sf0.001")))
        == expected
    )
