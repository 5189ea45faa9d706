"""Pack document pieces into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily, longest piece first. Its smallest piece is then swapped for two unpacked pieces if
they leave less unused space. Pieces of equal length are interchangeable, so the algorithm runs on the length
histogram, which has at most ``capacity`` rows. The result matches a single global run regardless of corpus size or
partitioning, and each piece's position is derived from its row number among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.llm.frames import column
from seatwright.operators.frames import aggregate, create_summary_df
from seatwright.operators.sequences import SizeEstimate, with_running_totals
from seatwright.sources.scratch import materialize

_SLOTS_SCHEMA = "length long, first long, last long, per_sequence long, first_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``pieces`` maps each piece length to its count per sequence."""

    pieces: Counter[int]
    repeats: int


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row of ``pieces`` to a sequence of at most ``capacity`` tokens, based on its ``length``.

    Adds zero-based ``sequence_id`` and ``offset`` columns, replacing any of the same name. Pieces are contiguous
    within a sequence. Equal-length pieces are ordered by a hash of ``keys``, which may be null, and duplicate rows
    each get their own slot. Both columns are null if the length is null, non-positive or over the capacity. Empty
    input gives empty output.
    """
    spark = pieces.sparkSession
    indexed = pieces.select(
        F.col("length").cast("long"),
        F.xxhash64(*keys).alias("draw"),
        F.monotonically_increasing_id().alias("row"),
        F.struct(*map(column, pieces.columns)).alias("piece"),
    )
    indexed = materialize(indexed, "pieces")
    is_valid_length = f"length BETWEEN 1 AND {capacity}"
    histogram = dict(
        indexed.filter(is_valid_length).groupBy("length").count().collect()
    )
    slots = create_summary_df(
        spark, _iter_slots(best_two_fit(histogram, capacity)), _SLOTS_SCHEMA
    )

    size_estimate = SizeEstimate(
        sum(histogram.values()), max(histogram.values(), default=0)
    )
    ranked = with_running_totals(
        indexed.filter(is_valid_length),
        ["length"],
        ["draw", "row"],
        {"turn": "1"},
        size_estimate,
    )
    packed = ranked.join(F.broadcast(slots), "length").filter(
        "turn BETWEEN first AND last"
    )
    packed = packed.selectExpr(
        "piece",
        "first_sequence + (turn - first) div per_sequence AS sequence_id",
        "first_offset + (turn - first) % per_sequence * length AS offset",
    )
    packed = packed.unionByName(
        indexed.filter(f"({is_valid_length}) IS NOT TRUE").select("piece"),
        allowMissingColumns=True,
    )
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return packed.select(
        *(packed["piece"][name].alias(name) for name in passthrough_cols),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group :func:`pack_pieces` output into one row per sequence, with ``length``, concatenated ``ids`` and ``pieces``.

    Unassigned pieces are dropped and extra columns are ignored. Duplicate pieces and null ids are retained. Each row
    holds only one sequence's ids, regardless of document length. Empty input gives empty output.
    """
    parts_expr = "array_sort(collect_list(struct(offset, length, doc_id, piece, ids)))"
    sequences = aggregate(
        packed.filter("sequence_id IS NOT NULL"),
        ["sequence_id"],
        total="sum(length)",
        parts=parts_expr,
    )
    return sequences.selectExpr(
        "sequence_id",
        "total AS length",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
        "transform(parts, part -> struct(part.doc_id, part.piece, part.offset, part.length)) AS pieces",
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that cover all pieces in ``histogram``, grouping sequences with the same layout.

    A pattern repeats until too few pieces of one of its lengths remain, so the number of patterns scales with the
    capacity rather than the number of pieces.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while len(lengths := np.flatnonzero(remaining)):
        greedy, free_space = Counter(), capacity
        while len(lengths := lengths[: np.searchsorted(lengths, free_space, "right")]):
            length, lengths = int(lengths[-1]), lengths[:-1]
            greedy[length] = min(int(remaining[length]), free_space // length)
            free_space -= length * greedy[length]

        pieces, smallest = greedy, min(greedy)
        if free_space:
            unpacked = remaining.copy()
            unpacked[list(greedy)] -= list(greedy.values())
            pair = _find_best_pair(unpacked, free_space + smallest)
            if sum(pair) > smallest:
                pieces = greedy - Counter([smallest]) + Counter(pair)

        required = greedy | pieces
        repeats = min(
            (int(remaining[length]) - required[length]) // count + 1
            for length, count in pieces.items()
        )
        remaining[list(pieces)] -= repeats * np.array(list(pieces.values()))
        yield PackingPattern(pieces, repeats)


def _find_best_pair(unpacked: np.ndarray, max_total: int) -> tuple[int, ...]:
    """Return the two lengths with the largest sum up to ``max_total``, or an empty tuple if no pair fits.

    Ties go to the most balanced pair, to conserve short pieces.
    """
    lengths = np.flatnonzero(unpacked[:max_total])
    shorter_idx = np.arange(np.searchsorted(lengths, max_total // 2, "right"))
    longer_idx = np.searchsorted(lengths, max_total - lengths[shorter_idx], "right") - 1
    is_feasible = (longer_idx > shorter_idx) | (unpacked[lengths[shorter_idx]] > 1)
    pairs = np.column_stack([lengths[shorter_idx], lengths[longer_idx]])[is_feasible][
        ::-1
    ]
    return tuple(pairs[pairs.sum(axis=1).argmax()].tolist()) if len(pairs) else ()


def _iter_slots(patterns: Iterator[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOTS_SCHEMA`` row per pattern and length, giving the range of piece row numbers assigned to it."""
    assigned, first_sequence = Counter(), 0
    for pieces, repeats in patterns:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            yield length, assigned[length] + 1, assigned[
                length
            ] + count * repeats, count, first_sequence, offset
            assigned[length] += count * repeats
            offset += count * length
        first_sequence += repeats
