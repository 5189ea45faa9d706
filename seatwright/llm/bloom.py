"""A Bloom filter built from native Spark functions, used to avoid shuffling most rows that have no match in a join.

The filter is a table of 64-bit words, and each key sets a few bits in one word. It has at most
``spark.seatwright.filterWords`` rows regardless of the number of keys, so it is safe to broadcast. Above roughly ten
keys per word the false positive rate climbs, which hurts performance but never affects correctness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.operators.frames import aggregate, union_by_name

FILTER_WORDS_KEY = "spark.seatwright.filterWords"
FILTER_WORDS_DEFAULT = 1 << 20

_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``build_df`` on ``keys`` (SQL expressions) and rows that cannot."""
    num_words = int(
        df.sparkSession.conf.get(FILTER_WORDS_KEY, str(FILTER_WORDS_DEFAULT))
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, {6 * _BITS_PER_KEY}) % {num_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, INT(shiftright({key_hash}, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    )
    bloom_df = aggregate(
        build_df.selectExpr(f"{word_index} AS _word", f"{bitmask} AS _bits"),
        ["_word"],
        _bits="bit_or(_bits)",
    )
    probed_df = df.join(F.broadcast(bloom_df), F.expr(f"{word_index} = _word"), "left")
    might_match = F.expr(f"({bitmask}) & ~coalesce(_bits, 0) = 0")
    return probed_df.filter(might_match).drop(*bloom_df.columns), probed_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def join_sparse(df: DataFrame, changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a large, wide ``df`` to a materialized ``changes_df`` that matches only a few of its rows.

    Rows rejected by the Bloom filter are scanned twice but not shuffled. ``changes_df`` grows with ``df``, so it is
    never broadcast. A shuffle hash join avoids sorting the rows.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(df, changes_df, keys)
    return union_by_name(
        candidates_df.join(changes_df.hint("shuffle_hash"), list(keys), "left"),
        unmatched_df,
    )
