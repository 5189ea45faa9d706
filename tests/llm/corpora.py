"""Small synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.operators.frames import create_summary_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS\n",
    "no\xa0break\u2003em \x1cfile \x85next İstanbul ΟΔΟΣ ǅ e\u0301 😀👩‍👩‍👧 東京都 \x00nul",
    "x" * 3_000,
    "same line\nsame line\n\n\n \nsame line \nsame line",
]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "key",
    "doc",
    "origin",
    "others",
    "claims",
    "node",
    "row",
    "length",
    "N_WORDS",
    "_row",
    "a.b",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 3_000) -> str:
    rng = random.Random(seed)
    return " ".join(
        _make_word(int(vocab_size * rng.random() ** 2)) for _ in range(num_words)
    )


def _make_word(number: int) -> str:
    syllables = "ba de fi go hu ka le mi no pu".split()
    return "".join(syllables[int(digit)] for digit in str(number))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_summary_df(spark, rows, "doc_id long, text string").coalesce(3)


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, null IDs, a duplicate row and an ID with two texts."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)], first_id))
    duplicate_row = (first_id - 1, generate_text(2, 80))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id - 1, generate_text(3, 80)),
        (None, generate_text(2, 80)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*(columns or "*")).collect()))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def create_vectors_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    return create_summary_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>, label int"
    )


def make_invalid_vectors(dimensions: int, first_id: int = 9_000) -> list[tuple]:
    padding = [0.5] * (dimensions - 1)
    vectors = [
        None,
        [],
        padding,
        [None, *padding],
        [*padding, math.nan],
        [-math.inf, *padding],
    ]
    return [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors, first_id)]


@cache
def huge_text() -> str:
    """Return about 4 MB of text with no repeated passages."""
    words = [_make_word(number) for number in range(3_000)]
    return " ".join(random.Random(0).choices(words, k=500_000))
