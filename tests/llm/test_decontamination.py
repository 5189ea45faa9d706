"""Test that index-based matching returns the same matches as a brute-force phrase search."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from seatwright.llm import queries
from seatwright.llm.bloom import FILTER_WORDS_KEY
from seatwright.llm.decontamination import (
    build_index,
    measure_contamination,
    find_matches,
)
from seatwright.operators.frames import create_summary_df
from tests.events import recorded
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    huge_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def create_items_df(spark, rows):
    return create_summary_df(spark, rows, "item_id long, text string")


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def build_reference_matcher(items, window=10, slack=0):
    """Return a function that yields every benchmark phrase match in a text."""
    phrases_by_first_term = defaultdict(set)
    for item_id, text in items:
        terms = extract_terms(text)
        for offset in range(max(len(terms) - window + 1, min(len(terms), 1))):
            phrases_by_first_term[terms[offset]].add(
                (item_id, offset, tuple(terms[offset : offset + window]))
            )

    def iter_matches(text):
        words = extract_terms(text)
        for start, word in enumerate(words):
            for item_id, offset, phrase in phrases_by_first_term.get(word, ()):
                lookahead = enumerate(
                    words[start : start + len(phrase) + slack], start + 1
                )
                if all(
                    end := next(
                        (position for position, token in lookahead if token == term), 0
                    )
                    for term in phrase
                ):
                    yield item_id, offset, start, end, end - start - len(phrase)

    return iter_matches


def expected_summaries(rows, items):
    matcher = build_reference_matcher(items)
    expected = Counter()
    for doc_id, text in rows:
        matches = list(matcher(text))
        matched_positions = {
            position
            for _, _, start, end, _ in matches
            for position in range(start, end)
        }
        item_ids = sorted({str(match[0]) for match in matches if match[0] is not None})
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected[
            doc_id,
            len(extract_terms(text)),
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matched_positions),
        ] += 1
    return expected


def test_query_handles_edge_cases_and_skewed_passage(crowded_spark, tmp_path):
    passage = generate_text(5, 40)
    items = [
        (10, passage),
        (9, passage[30:].upper()),
        (None, generate_text(3, 12)),
        (2, generate_text(2, 9)),
        (2, "TWO, words!"),
    ]
    items += [
        (10, passage),
        (3, "i̇stanbul"),
        (4, huge_text()[-200:]),
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]
    rows = [
        (
            n,
            f"{generate_text(100 + n, n)} {passage[: 300 * (n % 3 == 0) + n].replace(' ', '-_ ')}",
        )
        for n in range(90)
    ]
    rows += [*make_edge_case_rows(), (-1, huge_text())]
    for name, df in (
        ("documents", create_documents_df(crowded_spark, rows)),
        ("benchmark", create_items_df(crowded_spark, items)),
    ):
        conflicting_df = with_conflicting_columns(df).selectExpr(
            "*", "1 AS term", "1 AS at", "1 AS words"
        )
        conflicting_df.write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = queries.benchmark_contamination(crowded_spark, str(tmp_path))
    assert collect_row_counts(result_df) == expected_summaries(rows, items)


@pytest.mark.parametrize("window, slack, filter_words", [(4, 0, 1), (3, 2, 1 << 20)])
def test_phrase_and_proximity_matches_with_small_vocabulary(
    spark, window, slack, filter_words
):
    session = spark.newSession()
    rng = random.Random(slack)
    session.conf.set(FILTER_WORDS_KEY, filter_words)
    rows = [(n, " ".join(rng.choices("abcd", k=rng.randrange(60)))) for n in range(30)]
    items = [
        *((n, " ".join(rng.choices("abcde", k=n))) for n in range(9)),
        (9, "a a a a a"),
    ]
    matcher = build_reference_matcher(items, window, slack)
    result_df = find_matches(
        build_index(create_documents_df(session, rows)),
        create_items_df(session, items),
        window,
        slack,
    )
    assert collect_row_counts(result_df) == Counter(
        (doc_id, *match) for doc_id, text in rows for match in matcher(text)
    )


def test_index_is_reusable_across_benchmarks(spark):
    index = build_index(create_documents_df(spark, [(1, "a b c d x a b x c d e")]))
    result_df = measure_contamination(
        index, create_items_df(spark, [(2, "A b"), (10, "c d e")]), window=2
    )
    assert result_df.collect() == [(1, 11, 9, [(0, 4), (5, 7), (8, 11)], [2, 10], True)]
    assert measure_contamination(index, create_items_df(spark, [])).collect() == [
        (1, 11, 0, [], [], False)
    ]


def test_empty_corpus(spark):
    assert (
        measure_contamination(
            build_index(create_documents_df(spark, [])),
            create_items_df(spark, [(1, "a b")]),
        ).collect()
        == []
    )


def test_query_on_sample_data_uses_no_python_udfs(spark, data_dir, tmp_path):
    tables = (
        queries.table(spark, data_dir("sf0.001"), name)
        for name in ("documents", "benchmark")
    )
    expected = expected_summaries(
        *(table.select(table.columns[0], "text").collect() for table in tables)
    )
    with recorded(spark, tmp_path) as metrics:
        assert (
            collect_row_counts(
                queries.benchmark_contamination(spark, data_dir("sf0.001"))
            )
            == expected
        )
    assert any(row[-1] for row in expected) and not re.search(
        "Python|InArrow|Pandas", "".join(metrics.plans)
    )
