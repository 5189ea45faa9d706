"""Tests that chunk token IDs match the tokenizer and histogram packing matches sequential best-two-fit."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from seatwright.llm import queries, tokenizing
from seatwright.llm.sequence_packing import (
    assemble_sequences,
    best_two_fit,
    pack_pieces,
)
from seatwright.llm.tokenizing import WordEncoder, tokenize_and_chunk
from seatwright.llm.vocabularies import read_vocabulary
from seatwright.operators.frames import create_summary_df
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    huge_text,
    make_edge_case_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZÉßÿ9.,!?'|<>  \n\t\xa0\u0301Σİ東",
    "'s",
    "'LL",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "\x1c",
]


def pack_sequentially(lengths, capacity):
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        free_space = capacity - sum(sequence[:-1])
        pairs = [
            (a + b, b, a)
            for a, b in combinations(remaining, 2)
            if sequence[-1] < a + b <= free_space
        ]
        if pairs:
            remaining = sorted([*remaining, sequence[-1]], reverse=True)
            sequence[-1:] = max(pairs)[1:]
            remaining.remove(sequence[-1])
            remaining.remove(sequence[-2])
        sequences.append(sorted(sequence))
    return sequences


def expected_pieces(rows, chunk_size):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.PACKING_TOKENIZER_FILE))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, piece, start, len(ids[start : start + chunk_size]), ids[
                start : start + chunk_size
            ].tobytes()


def check_and_get_sequence_lengths(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return its sorted piece lengths."""
    pieces_by_sequence = defaultdict(list)
    for row in rows:
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length))
    assert sorted(pieces_by_sequence) == list(range(len(pieces_by_sequence)))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return [
        sorted(length for _, length in pieces_by_sequence[sequence_id])
        for sequence_id in sorted(pieces_by_sequence)
    ]


def test_best_two_fit_replaces_smallest_piece_with_pair():
    patterns = best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)
    assert [pattern.pieces for pattern in patterns] == [
        {5: 1, 3: 1, 2: 1},
        {4: 2, 2: 1},
    ]


@settings(max_examples=400, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9), max_size=8))
def test_histogram_packing_matches_sequential_packing(histogram):
    patterns = best_two_fit(histogram, 24)
    actual = [
        sorted(pieces.elements())
        for pieces, repeats in patterns
        for _ in range(repeats)
    ]
    assert actual == pack_sequentially(Counter(histogram).elements(), 24)


def test_pattern_count_is_bounded_for_billions_of_pieces():
    histogram = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**8, 2048).tolist(), 1)
    )
    patterns = list(best_two_fit(histogram, 2048))
    assert len(patterns) < 4 * 2048
    assert sum(pieces.total() * repeats for pieces, repeats in patterns) == sum(
        histogram.values()
    )


@pytest.mark.parametrize("file", [queries.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 300)
    tokenizer_json = read_vocabulary(file).decode()
    rng = random.Random(0)
    encoder = WordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder._spelling
    for _ in range(1_000):
        texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(2)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.PACKING_TOKENIZER_FILE))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    ids, _ = WordEncoder(tokenizer.to_str()).encode(pa.array(["The end, at last."]))
    assert ids.tolist() == tokenizer.encode("The end, at last.").ids


def test_chunks_packs_and_assembles_edge_case_rows(crowded_spark):
    docs_df = with_conflicting_columns(
        create_documents_df(crowded_spark, make_edge_case_rows())
    )
    pieces_df = tokenize_and_chunk(
        docs_df,
        queries.PACKING_TOKENIZER_FILE,
        256,
        keep=["doc_id", "row", "length", "a.b"],
    )
    packed_df = pack_pieces(pieces_df, 256)
    rows = packed_df.collect()
    assert collect_row_counts(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected_pieces(make_edge_case_rows(), 256))
    assert check_and_get_sequence_lengths(rows, 256) == pack_sequentially(
        [row.length for row in rows], 256
    )
    ids_by_sequence = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        and row.row == "mine"
        for row in rows
    )


def test_invalid_lengths_get_null_sequence_id_and_offset(spark):
    rows = [(1, 0, length, -1) for length in (None, 0, 11, 10)]
    pieces_df = create_summary_df(
        spark, rows, "doc_id long, piece int, length int, offset int"
    )
    assert collect_row_counts(
        pack_pieces(pieces_df, 10), "length", "sequence_id", "offset"
    ) == Counter([(None, None, None), (0, None, None), (11, None, None), (10, 0, 0)])


def test_empty_input(spark):
    packed_df = pack_pieces(
        tokenize_and_chunk(
            create_documents_df(spark, []), queries.PACKING_TOKENIZER_FILE
        )
    )
    assert packed_df.count() == assemble_sequences(packed_df).count() == 0


def test_large_document(spark):
    rows = [(1, huge_text())]
    packed_df = pack_pieces(
        tokenize_and_chunk(
            create_documents_df(spark, rows), queries.PACKING_TOKENIZER_FILE
        )
    )
    assert collect_row_counts(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected_pieces(rows, 2048))


def test_query_on_sample_data(spark, data_dir):
    docs = (
        queries.table(spark, data_dir("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.packed_pieces(spark, data_dir("sf0.001")).collect()
    expected = Counter(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(docs, 2048)
    )
    assert Counter(row[:5] for row in rows) == expected
    assert (
        len(check_and_get_sequence_lengths(rows, 2048))
        <= 1.01 * sum(row.length for row in rows) / 2048 + 1
    )
