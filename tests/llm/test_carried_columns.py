"""Test that operators preserve passthrough columns of any type, including null values."""

import pytest
from pyspark.sql import functions as F

from seatwright.llm import queries
from seatwright.llm.segmentation import sample_segmentations
from seatwright.llm.sequence_packing import pack_pieces
from seatwright.llm.simhash import drop_near_duplicates
from seatwright.llm.substring_dedup import remove_repeated_passages
from seatwright.llm.surrogates import replace_personal_data
from seatwright.llm.token_counts import count_tokens
from seatwright.llm.tokenizing import tokenize_and_chunk
from tests.llm.corpora import create_documents_df, generate_text

# Each name deliberately collides with an intermediate column of one of the operators.
EXTRA_COLUMNS = {
    "surrogates": "map('a', array(1, NULL))",
    "at": "timestamp '2025-03-09 07:30:00Z'",
    "seed": "timestamp_ntz '2025-03-09 02:30:00'",
    "draw": "CAST(1.25 AS DECIMAL(30, 4))",
    "fingerprint": "X'00FF'",
    "kind": "named_struct('text', 'inner', 'doc_id', date '1999-12-31')",
    "_kept_0": "double('nan')",
    "turn": "parse_json('{\"a\": [1]}')",
}
OPERATORS = {
    "simhash": drop_near_duplicates,
    "passages": remove_repeated_passages,
    "surrogates": lambda docs: replace_personal_data(docs, "secret"),
    "segmentations": lambda docs: sample_segmentations(
        docs, queries.SENTENCEPIECE_MODEL_FILE, samples=1, keep=docs.columns
    ),
    "packing": lambda docs: pack_pieces(
        tokenize_and_chunk(docs, queries.PACKING_TOKENIZER_FILE, keep=docs.columns)
    ),
    "counts": lambda docs: count_tokens(docs, "byte_bpe_50k.tiktoken"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_passthrough_columns(spark, name):
    docs = create_documents_df(spark, [(n, generate_text(n, 60)) for n in range(3)])
    docs = docs.withColumns(
        {
            column: F.expr(f"IF(doc_id > 0, {value}, NULL)")
            for column, value in EXTRA_COLUMNS.items()
        }
    )
    row_json = F.to_json(F.struct(*docs.columns))
    assert sorted(OPERATORS[name](docs).select(row_json).collect()) == sorted(
        docs.select(row_json).collect()
    )
