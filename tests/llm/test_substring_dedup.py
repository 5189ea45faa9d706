"""Tests that de Bruijn graph deduplication removes the same words as a brute-force index of all sliding windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seatwright.llm import queries
from seatwright.llm.substring_dedup import (
    _compact_paths,
    _verify_and_remove_spans,
    remove_repeated_passages,
)
from seatwright.llm.words import SpanHasher, TokenizedTexts
from seatwright.operators.frames import create_summary_df
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    huge_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def expected_cuts(rows, window):
    tokenized_rows = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(
                " ".join(words[start : start + window]), doc_id
            )
    expected = Counter()
    for doc_id, words in tokenized_rows:
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[" ".join(words[start : start + window])] < doc_id
            ):
                removed_positions.update(range(start, start + window))
        remaining_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), remaining_text] += 1
    return expected


def actual_cuts(df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in df.collect()
    )


def make_overlapping_texts(seed):
    """Build documents from overlapping slices of a few sources, with duplicates, periodic text and a common passage."""
    rng = random.Random(seed)
    sources = [generate_text(n, 1_500).split() for n in range(3)] + [
        ["la", "di", "da"] * 100,
        ["oh"] * 200,
    ]
    rows = []
    for doc_id in rng.sample(range(-50, 500), 120):
        words = generate_text(99, 70).split() if rng.random() < 0.4 else []
        for source in rng.choices(sources, k=rng.randint(1, 4)):
            start = rng.randrange(len(source))
            words += source[start : start + rng.choice([20, 49, 50, 51, 120, 1_400])]
            words += generate_text(rng.random(), rng.randint(0, 30)).split()
        rows.append(
            (
                doc_id,
                "".join(word + rng.choice([" ", " ", "\n", " \t "]) for word in words),
            )
        )
    duplicates = [(n, rows[0][1]) for n in range(600, 660)]
    return [
        *rows,
        *duplicates,
        (rows[1][0], rows[2][1]),
        rows[3],
        (1 << 62, rows[4][1]),
    ]


def test_overlapping_texts_and_edge_case_rows_match_reference(crowded_spark):
    rows = (
        make_overlapping_texts(0) + make_edge_case_rows() + make_edge_case_rows(9_500)
    )
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(crowded_spark, rows))
    )
    assert actual_cuts(deduplicated_df) == expected_cuts(rows, 50)
    assert collect_row_counts(
        deduplicated_df, "origin", "others", "claims", "`a.b`"
    ) == {("mine",) * 4: len(rows)}


@pytest.mark.parametrize(
    "window, letters", [(2, "abcdefghijklmnopqrstuvwxyz"), (9, "ab")]
)
def test_highly_branching_graphs_match_reference(spark, window, letters):
    rng = random.Random(window)
    rows = [
        (rng.randrange(40), " ".join(rng.choices(letters, k=rng.randrange(40))))
        for _ in range(60)
    ]
    assert actual_cuts(
        remove_repeated_passages(create_documents_df(spark, rows), window)
    ) == expected_cuts(rows, window)


def make_hash_collision_texts():
    """Return two single-run texts whose polynomial hashes collide because they follow the Thue-Morse sequence."""
    for seed in range(10_000):
        phrase = generate_text(seed, 25)
        window_hashes = SpanHasher(
            TokenizedTexts(pa.array([f"{phrase} a {phrase} b {phrase}"]))
        ).at(np.arange(52), 25)
        if window_hashes.argmin() == 0:
            bits = [i.bit_count() % 2 for i in range(2_048)]
            return [
                phrase + "".join(f" {letters[bit]} {phrase}" for bit in bits)
                for letters in ("ab", "ba")
            ]


def test_distinguishes_runs_with_colliding_hashes(spark):
    rows = list(enumerate(make_hash_collision_texts()))
    words = TokenizedTexts(pa.array([text for _, text in rows]))
    assert len(set(SpanHasher(words).at(words.bounds[:-1], words.counts))) == 1
    actual = actual_cuts(remove_repeated_passages(create_documents_df(spark, rows)))
    assert {n_removed for _, _, n_removed, _ in actual} == {
        0,
        53_273,
    } and actual == expected_cuts(rows, 50)


def test_large_documents(spark):
    words = huge_text().split()
    overlapping_text = " ".join(
        ["first", *words[100_000:200_000], "between", *words[-60:], *words[::-1]]
    )
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, [(1, huge_text()), (2, overlapping_text)])
    ).orderBy("doc_id")
    assert [row.removed for row in deduplicated_df.select("removed").collect()] == [
        [],
        [(1, 100_001), (100_002, 100_062)],
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ty\n\na  b\nc z  w\n"),
        (3, "x a b c\n"),
        (4, "a b c"),
        (5, " a b  "),
        (6, None),
    ]
    actual = (
        remove_repeated_passages(create_documents_df(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        "a b c",
        " x\ty\n\nz  w\n",
        "x",
        "",
        " a b  ",
        None,
    ]
    assert actual[1].removed == [(2, 5)]


def test_compaction_merges_only_contiguous_paths(spark):
    paths = [(0, 3, 10, 11), (3, 2, 11, 12), (5, 4, 12, 13), (20, 1, 13, 14)]
    schema = "at long, edges long, tail long, head long, doc_id long, source_id long, shift long"
    paths_df = create_summary_df(
        spark, [(*path, 7, 7, 0) for path in paths] + [(9, 2, 13, 15, 7, 1, 4)], schema
    )
    assert collect_row_counts(_compact_paths(paths_df)) == {(7, 0, 9): 1, (7, 20, 1): 1}


def test_false_positive_span_removes_only_verified_matches():
    batch = pa.record_batch(
        {"text": ["a b c d e f g"], "claims": [[{"start": 1, "words": "b c d X f g"}]]}
    )
    assert _verify_and_remove_spans(batch, 3)["text"].to_pylist() == ["a e f g"]


def test_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0


def test_query_on_sample_data(spark, data_dir):
    rows = (
        queries.table(spark, data_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (*fields, hashlib.sha256(remaining_text.encode()).hexdigest()): 1
        for *fields, remaining_text in expected_cuts(rows, 50)
    }
    assert (
        collect_row_counts(
            queries.repeated_passages(spark, data_dir("sf0.01")).drop("removed")
        )
        == expected
    )
