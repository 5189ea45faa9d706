"""Test that sampled segmentations are distinct, lossless, deterministic and follow the reported probabilities."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece

from seatwright.llm import queries
from seatwright.llm.frames import ROW_INDEX_COLUMN
from seatwright.llm.lattice import Vocabulary
from seatwright.llm.segmentation import _Sampler, decode, sample_segmentations
from seatwright.llm.vocabularies import read_vocabulary
from seatwright.operators.frames import create_summary_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    huge_text,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return read_vocabulary(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def processor(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def enumerate_segmentations(processor, text):
    if not text:
        return [()]
    prefixes = [
        (processor.piece_to_id(text[:size]), size) for size in range(1, len(text) + 1)
    ]
    prefixes = [
        ((piece_id,), size)
        for piece_id, size in prefixes
        if piece_id != processor.unk_id()
    ]
    if all(size > 1 for _, size in prefixes):
        prefixes.append(
            (
                tuple(
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in text[0].encode()
                ),
                1,
            )
        )
    return [
        prefix + suffix
        for prefix, size in prefixes
        for suffix in enumerate_segmentations(processor, text[size:])
    ]


def compute_segmentation_probabilities(model, processor, text, alpha):
    log_weights = Vocabulary(model, alpha).log_weights
    weights = {
        ids: math.exp(log_weights[list(ids)].sum())
        for ids in enumerate_segmentations(processor, processor.normalize(text))
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def draw(model, text, num_rows, num_samples, alpha):
    result = _Sampler(model, num_samples, alpha, 0)(
        pa.record_batch({"doc_id": range(num_rows), "text": [text] * num_rows})
    )
    return {**result, "ids": list(map(tuple, result["ids"].to_pylist()))}


@pytest.mark.parametrize("text", ["the cat", "a  é\n𓀀b"])
def test_excess_sample_count_returns_each_segmentation_once(model, processor, text):
    expected = compute_segmentation_probabilities(model, processor, text, 0.3)
    result = draw(model, text, 1, len(expected) + 5, 0.3)
    assert sorted(result["ids"]) == sorted(expected)
    assert list(map(math.exp, result["log_probability"])) == pytest.approx(
        [expected[ids] for ids in result["ids"]]
    )
    assert result["log_inclusion"] == pytest.approx([0] * len(expected))


def test_frequencies_match_sampling_without_replacement(model, processor):
    num_rows = 12_000
    probabilities = compute_segmentation_probabilities(model, processor, "a cat", 0.15)
    result = draw(model, "a cat", num_rows, 2, 0.15)
    observed_counts = Counter(zip(result["sample"], result["ids"]))
    assert len(set(zip(result[ROW_INDEX_COLUMN], result["ids"]))) == 2 * num_rows
    for ids, p_first in probabilities.items():
        p_second = sum(
            p_other * p_first / (1 - p_other)
            for other_ids, p_other in probabilities.items()
            if other_ids != ids
        )
        for sample, expected in enumerate([p_first, p_second]):
            assert (
                abs(observed_counts[sample, ids] - num_rows * expected)
                < 4.5 * math.sqrt(num_rows * expected) + 1
            )

    weights = [
        math.exp(p - q)
        for p, q in zip(result["log_probability"], result["log_inclusion"])
    ]
    estimate = (
        sum(weight * len(ids) for weight, ids in zip(weights, result["ids"])) / num_rows
    )
    assert estimate == pytest.approx(
        sum(p * len(ids) for ids, p in probabilities.items()), rel=0.03
    )


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, processor):
    docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + [(1, "a ▁ mark")])
    )
    sampled_df = sample_segmentations(
        docs, queries.SENTENCEPIECE_MODEL_FILE, 3, keep=["doc_id", "text", "length"]
    )
    segmentations = defaultdict(set)
    for row in sampled_df.withColumn(
        "decoded", decode("ids", queries.SENTENCEPIECE_MODEL_FILE)
    ).collect():
        assert (
            row.decoded
            == processor.decode(row.ids)
            == (row.text or "").replace("▁", " ")
        )
        assert row.lossless == (row.doc_id != 1) and row.log_inclusion <= 0
        segmentations[row.doc_id, row.text].add(tuple(row.ids))
    assert all(
        len(segmentations[key]) == 3 for key in segmentations if (key[1] or "").strip()
    )
    assert segmentations[None, None] == segmentations[9_001, ""] == {()}

    def collect_sample_hashes(df, **options):
        return collect_row_counts(
            sample_segmentations(
                df, queries.SENTENCEPIECE_MODEL_FILE, 3, **options
            ).selectExpr("doc_id", "xxhash64(*)")
        )

    assert (
        collect_sample_hashes(docs)
        == collect_sample_hashes(docs.repartition(5))
        != collect_sample_hashes(docs, seed=1)
    )


def test_decode_matches_sentencepiece_and_handles_invalid_ids(spark, processor):
    valid_ids = [[1, *processor.encode(text), 2] for text in EDGE_CASE_TEXTS if text]
    df = create_summary_df(
        spark, zip([*valid_ids, None, [], [None, -5, 10**6], [258]]), "ids array<int>"
    ).coalesce(1)
    decoded = [
        text
        for (text,) in df.select(
            decode("ids", queries.SENTENCEPIECE_MODEL_FILE)
        ).collect()
    ]
    assert decoded == [*map(processor.decode, valid_ids), "", "", "⁇  ⁇  ⁇ ", "\ufffd"]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    assert sample_segmentations(
        create_documents_df(spark, rows), queries.SENTENCEPIECE_MODEL_FILE
    ).count() == len(rows)


def test_multi_megabyte_text(spark, processor):
    first, second = sample_segmentations(
        create_documents_df(spark, [(1, huge_text())]), queries.SENTENCEPIECE_MODEL_FILE
    ).toArrow()["ids"]
    assert (
        first != second
        and processor.decode(second.values.to_numpy().tolist()) == huge_text()
    )


def log_total_weight(processor, log_weights, text):
    """Return the log of the total weight of all segmentations, using the forward algorithm over the whole text."""
    log_totals = [0.0]
    for end in range(1, len(text) + 1):
        pieces = [
            (start, processor.piece_to_id(text[start:end]))
            for start in range(max(end - 20, 0), end)
        ]
        path_scores = [
            log_totals[start] + log_weights[piece_id]
            for start, piece_id in pieces
            if piece_id != processor.unk_id()
        ]
        if pieces[-1][1] == processor.unk_id():
            byte_fallback_ids = [
                processor.piece_to_id(f"<0x{byte:02X}>")
                for byte in text[end - 1].encode()
            ]
            path_scores.append(log_totals[-1] + log_weights[byte_fallback_ids].sum())
        log_totals.append(
            max(path_scores)
            + math.log(sum(math.exp(score - max(path_scores)) for score in path_scores))
        )
    return log_totals[-1]


def test_query_probabilities_match_reference_forward_algorithm(
    spark, data_dir, model, processor
):
    log_weights = Vocabulary(model, 0.3).log_weights
    rows = (
        queries.table(spark, data_dir("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    log_totals = {
        doc_id: log_total_weight(processor, log_weights, processor.normalize(text))
        for doc_id, text in rows
    }
    for row in queries.sampled_segmentations(spark, data_dir("sf0.001")).collect():
        assert row.log_probability == pytest.approx(
            log_weights[row.ids].sum() - log_totals[row.doc_id]
        )


def test_query_on_sample_data(spark, data_dir):
    sampled_df = queries.sampled_segmentations(spark, data_dir("sf0.001"))
    num_docs = queries.table(spark, data_dir("sf0.001"), "documents").count()
    assert sampled_df.selectExpr(
        "every(lossless)", "count(DISTINCT doc_id, ids)"
    ).first() == (True, 2 * num_docs)
