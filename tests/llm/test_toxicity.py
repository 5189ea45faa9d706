"""Tests for toxic passage detection by maximal segment search and for score calibration on held-out documents."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwright.llm import queries
from seatwright.llm.segments import ExtremeValueLaw, maximal_segments
from seatwright.llm.toxicity import (
    _compute_minhash,
    _fit_platt_scaling,
    fit_toxicity_model,
    score_toxicity,
)
from seatwright.operators.frames import create_summary_df
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    huge_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic insults used only for testing.
INSULTS = ["grobnak", "snivelwort", "dreckle", "plonkish"]


def generate_toxic_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for position in rng.sample(range(n_words), 4):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def create_labels_df(spark, rows):
    return create_summary_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n, 120) if n % 5 == 0 else generate_text(n, 120))
        for n in range(600)
    ]
    duplicates = [(n, generate_toxic_text(0, 120)) for n in range(1_000, 1_300)]
    labels = [(n, int(n % 5 == 0 or n >= 1_000)) for n, _ in rows + duplicates] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 0),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + duplicates + make_edge_case_rows())
    )
    return fit_toxicity_model(
        docs_df,
        create_labels_df(spark, labels + [(n, 0) for n, _ in make_edge_case_rows()]),
    )


def find_maximal_segments(scores, offset=0):
    """Find maximal segments by brute force: take the highest-scoring one (shortest on ties) and recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *find_maximal_segments(scores[:a], offset),
        (offset + a, offset + b, total),
        *find_maximal_segments(scores[b:], offset + b),
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    hits = [position for position, score in enumerate(scores) if score > 0]
    assert maximal_segments(
        hits, [scores[position] for position in hits], -2
    ) == find_maximal_segments(scores)


def test_p_values_of_non_toxic_text_are_approximately_uniform():
    rng = random.Random(0)
    doc_scores = [
        [1 + rng.expovariate(0.8) for _ in range(500) if rng.random() < 0.004]
        for _ in range(2_000)
    ]
    distribution = ExtremeValueLaw.fit(
        500 * len(doc_scores), sum(map(len, doc_scores)), sum(map(sum, doc_scores)), 1.0
    )
    false_positive_rate = sum(
        distribution.p_value(max(scores), 500) <= 0.05
        for scores in doc_scores
        if scores
    ) / len(doc_scores)
    assert distribution.decay == pytest.approx(
        0.8, rel=0.1
    ) and false_positive_rate == pytest.approx(0.05, abs=0.015)


def test_evidence_increases_with_passage_count_and_decreases_with_length():
    distribution = ExtremeValueLaw(0.01, 1.0)
    assert distribution.evidence([], 100) == 0
    assert distribution.evidence([9.0], 100) == pytest.approx(
        -math.log(distribution.p_value(9.0, 100))
    )
    assert (
        distribution.evidence([9.0, 9.0], 100)
        > distribution.evidence([9.0], 100)
        > distribution.evidence([9.0], 10_000)
    )


@pytest.mark.parametrize("intercept, slope", [(-3, 2), (-14, 7)])
def test_platt_scaling_recovers_parameters_including_steep_slopes(intercept, slope):
    rng = np.random.default_rng(0)
    evidence = rng.uniform(0, 6, 50_000) * (rng.random(50_000) < 0.2)
    labels = rng.random(50_000) < 1 / (1 + np.exp(-intercept - slope * evidence))
    assert _fit_platt_scaling(evidence, labels) == pytest.approx(
        (intercept, slope), rel=0.15
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"É {generate_text(7, 9_000)} «Grobnak», you DRECKLE! {generate_text(8, 9_000)} plonkishly-snivelwort {generate_text(9, 9_000)}"
    row = score_toxicity(create_documents_df(spark, [(1, text)]), model).first()
    assert row.predicted == 1
    assert [text[span.start : span.end] for span in row.passages] == [
        "Grobnak», you DRECKLE",
        "plonkishly-snivelwort",
    ]


def test_locates_toxic_passage_in_large_document(spark, model):
    passage = " ".join(INSULTS * 2)
    row = score_toxicity(
        create_documents_df(spark, [(1, f"{huge_text()} {passage} the end")]),
        model,
        keep=[],
    ).first()
    assert row.predicted == 1
    assert [(span.start, span.end - span.start) for span in row.passages] == [
        (len(huge_text()) + 1, len(passage))
    ]


def test_splits_tokens_on_whitespace_punctuation_and_symbols(spark, model):
    texts = [
        separator.join(["you", *INSULTS])
        for separator in " \xa0\u2003\u200b\u3000—…、·×€😀"
    ]
    rows = score_toxicity(create_documents_df(spark, enumerate(texts)), model).collect()
    assert len({row.score for row in rows}) == 1 and rows[0].predicted == 1
    assert {(span.start, span.end) for row in rows for span in row.passages} == {
        (4, len(texts[0]))
    }


def tokenize(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())


def train_reference_scorer(examples):
    """Fit log-odds weights on (text, label) pairs and return a function that maps a text to its segment scores."""
    feature_counts = [Counter(), Counter()]
    totals = [0, 0]
    for text, label in examples:
        words = set(tokenize(text))
        feature_counts[label].update(words | {f"{word[:6]}*" for word in words})
        totals[label] += len(words)
    priors = [(total + 1) / (sum(totals) + 2) for total in totals]
    rates = {}
    for feature in feature_counts[1]:
        counts = [class_counts[feature] for class_counts in feature_counts]
        non_toxic_rate, toxic_rate = (
            (count + 2 * prior) / (total + 1)
            for count, prior, total in zip(counts, priors, totals)
        )
        log_likelihood_ratio = sum(
            count * math.log(count / sum(counts) / prior)
            for count, prior in zip(counts, priors)
            if count
        )
        if math.log(toxic_rate / non_toxic_rate) >= 1 and log_likelihood_ratio >= 8:
            rates[feature] = (non_toxic_rate, toxic_rate)
    oov_rates = [
        1 - min(sum(pair[label] for pair in rates.values()) / 2, cap)
        for label, cap in enumerate([0.25, 0.5])
    ]

    def score_segments(text):
        pairs = [
            rates.get(word) or rates.get(f"{word[:6]}*") or oov_rates
            for word in tokenize(text)
        ]
        return [
            score
            for _, _, score in find_maximal_segments(
                [
                    math.log(toxic_rate / non_toxic_rate)
                    for non_toxic_rate, toxic_rate in pairs
                ]
            )
        ]

    return score_segments


def test_scores_match_reference_end_to_end(spark):
    texts = [
        (
            generate_toxic_text(n, 40).replace(" ", "—", 9)
            if n % 4 == 0
            else generate_text(n, 40).title()
        )
        for n in range(400)
    ]
    labels = [int((n % 4 == 0) != (n % 31 == 0)) for n in range(300)]
    folds = (_compute_minhash(pa.record_batch({"text": texts}))["family"] % 4).tolist()
    examples = list(zip(texts, labels, folds))
    fold_scorers = [
        train_reference_scorer(
            [(text, label) for text, label, fold in examples if fold != held_out_fold]
        )
        for held_out_fold in range(4)
    ]
    out_of_fold_results = [
        (fold_scorers[fold](text), len(tokenize(text))) for text, _, fold in examples
    ]
    non_toxic_results = [
        result for result, label in zip(out_of_fold_results, labels) if not label
    ]
    segment_scores = [score for scores, _ in non_toxic_results for score in scores]
    distribution = ExtremeValueLaw.fit(
        sum(n_tokens for _, n_tokens in non_toxic_results),
        len(segment_scores),
        sum(segment_scores),
        1.0,
    )
    intercept, slope = _fit_platt_scaling(
        np.log1p([distribution.evidence(*result) for result in out_of_fold_results]),
        np.array(labels),
    )
    scorer = train_reference_scorer(zip(texts, labels))
    evidence = [
        distribution.evidence(scorer(text), len(tokenize(text))) for text in texts
    ]
    expected = [
        1 / (1 + math.exp(-intercept - slope * math.log1p(value))) for value in evidence
    ]

    docs_df = create_documents_df(spark, enumerate(texts))
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, create_labels_df(spark, enumerate(labels)))
    )
    assert segment_scores and min(expected) < 0.1 < 0.9 < max(expected)
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected)


def test_lexicon_has_no_size_limit(spark):
    """All toxic documents contain the same 120,000 words, each in a different order."""
    words = [f"w{i}" for i in range(120_000)]
    rows = [(n, " ".join(random.Random(n).sample(words, len(words)))) for n in range(8)]
    rows += [(n, " ".join(f"{n}x{i}" for i in range(120_000))) for n in range(10, 26)]
    fitted_model = fit_toxicity_model(
        create_documents_df(spark, rows),
        create_labels_df(spark, [(n, int(n < 8)) for n, _ in rows]),
    )
    assert len(fitted_model.lexicon.features) == len(words) + len(
        {word[:6] for word in words}
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows = [
        (n, generate_toxic_text(n, 60) if n % 5 == 0 else generate_text(n, 60))
        for n in range(400)
    ]
    scores = []
    for flip in (False, True):
        labels = [
            (n, int((n % 5 == 0) != (flip and zlib.crc32(str(n).encode()) % 3 == 1)))
            for n, _ in rows
        ]
        create_documents_df(spark, rows).write.parquet(
            f"{tmp_path}/{flip}/documents.parquet"
        )
        create_labels_df(spark, labels).write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        scores.append(
            collect_row_counts(
                queries.toxicity_scores(spark, f"{tmp_path}/{flip}"),
                "doc_id",
                "score",
                "predicted",
            )
        )
    assert scores[0] == scores[1] and {
        doc_id for doc_id, _, toxic in scores[0] if toxic
    } == set(range(0, 400, 5))


def test_benign_words_from_duplicated_toxic_document_score_low(spark, model):
    assert (
        score_toxicity(create_documents_df(spark, [(1, generate_text(0, 120))]), model)
        .first()
        .score
        < 0.1
    )


def test_edge_case_rows_are_preserved_and_scored_non_toxic(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    scored_df = score_toxicity(docs_df, model)
    assert collect_row_counts(
        scored_df, "doc_id", "text", "`a.b`", "_row"
    ) == collect_row_counts(docs_df, "doc_id", "text", "`a.b`", "_row")
    assert all(
        0 <= score < 0.1 and predicted == 0
        for score, predicted in collect_row_counts(scored_df, "score", "predicted")
    )


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_empty_or_single_class_labels_give_constant_scores(spark, labels, expected):
    docs_df = create_documents_df(
        spark,
        [
            (1, generate_text(1, 50)),
            (2, generate_text(2, 50)),
            (3, generate_toxic_text(3, 50)),
        ],
    )
    constant_model = fit_toxicity_model(docs_df, create_labels_df(spark, labels))
    assert [
        row.score for row in score_toxicity(docs_df, constant_model).collect()
    ] == pytest.approx([expected] * 3, abs=0.01)
    assert score_toxicity(docs_df.limit(0), constant_model).count() == 0


def test_held_out_precision_and_recall(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir("sf0.1"))
    rows = (
        scored_df.join(queries.table(spark, data_dir("sf0.1"), "labels"), "doc_id")
        .drop("passages")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out = [row for row in rows if row.held_out]
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out)
    assert true_positives >= 0.9 * sum(row.toxic for row in held_out)
