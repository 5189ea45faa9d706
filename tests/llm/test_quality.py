"""Test text statistics against a reference implementation, and boosted trees under monotonic constraints."""

from collections import Counter

import numpy as np
import pytest

from seatwright.llm import queries
from seatwright.llm.boosting import fit_forest
from seatwright.llm.quality import fit_quality_model, score_quality
from seatwright.llm.training import is_held_out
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

COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def wavy():
    rng = np.random.default_rng(0)
    features = rng.uniform(-2, 2, (4_000, 3))
    signal = (
        features[:, 0]
        + np.sin(5 * features[:, 0])
        - features[:, 1]
        + np.cos(4 * features[:, 1])
        + features[:, 2] ** 2
        - 1.3
    )
    labels = (signal + rng.normal(0, 0.3, len(features)) > 0).astype(int)
    return features, labels, fit_forest(features[:3_000], labels[:3_000], [1, -1, 0])


def test_forest_holdout_accuracy(wavy):
    features, labels, forest = wavy
    assert (
        (forest.probability(features[3_000:]) > 0.5) == labels[3_000:]
    ).mean() > 0.83


@pytest.mark.parametrize("feature, trend", [(0, 1), (1, -1)])
def test_monotonic_constraints_hold_on_non_monotonic_data(wavy, feature, trend):
    features, _, forest = wavy
    probabilities = [
        forest.probability(np.where(np.arange(3) == feature, x, features[:200]))
        for x in np.linspace(-3, 3, 80)
    ]
    assert (trend * np.diff(probabilities, axis=0) >= -1e-12).all()


def test_vectorized_scoring_matches_recursive_traversal(wavy):
    features, _, forest = wavy

    def predict_tree(row, node):
        if forest.left[node] == node:
            return forest.value[node]
        return predict_tree(
            row,
            forest.left[node] + int(row[forest.feature[node]] > forest.threshold[node]),
        )

    margins = np.array(
        [
            forest.bias + sum(predict_tree(row, root) for root in forest.roots)
            for row in features[:50]
        ]
    )
    assert forest.probability(features[:50]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_scores_edge_case_rows_without_labels(spark):
    ngram = "a b c d e f g h"
    borderline_texts = [f"{ngram} {generate_text(n, n)} {ngram}" for n in (37, 38)] + [
        generate_text(4, 19),
        generate_text(4, 20),
        ngram,
        ngram,
    ]
    rows = make_edge_case_rows() + list(
        enumerate([*borderline_texts, "z " * 9, "#*$%&|<> é#\r\né#\r\né#", huge_text()])
    )
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    forest = fit_quality_model(
        docs,
        create_summary_df(spark, [(None, 1), (1, None)], "doc_id long, quality int"),
    )
    expected = Counter(
        (*stats, not stats[-1]) for stats in (expected_statistics(*row) for row in rows)
    )
    assert collect_row_counts(score_quality(docs, forest), *COLUMNS, "kept") == expected
    assert score_quality(create_documents_df(spark, []), forest).count() == 0
    assert collect_row_counts(
        score_quality(create_documents_df(spark, [(1, None)]), forest), *COLUMNS
    ) == {expected_statistics(1, None): 1}


def test_query_on_sample_data(spark, data_dir):
    sample_dir = data_dir("sf0.01")
    result_df = queries.quality_verdicts(spark, sample_dir)
    rows = (
        queries.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_row_counts(result_df, *COLUMNS) == Counter(
        expected_statistics(*row) for row in rows
    )
    holdout_df = result_df.filter(is_held_out() & ~result_df.base_failed).select(
        "doc_id", "kept"
    )
    confusion_matrix = collect_row_counts(
        holdout_df.join(queries.table(spark, sample_dir, "labels"), "doc_id"),
        "kept",
        "quality",
    )
    assert (
        confusion_matrix[True, 1] + confusion_matrix[False, 0]
        >= 0.95 * confusion_matrix.total()
    )
    assert confusion_matrix[False, 0] > confusion_matrix[True, 0]
