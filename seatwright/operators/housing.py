"""Assign blocks to classes in their cell using best-fit decreasing bin packing, for cells of any size.

Blocks of the same size are interchangeable, as are classes with the same number of free seats. Best fit therefore
runs on two histograms per cell and produces a short list of run-length encoded assignments. Blocks and classes are
numbered within their histogram bucket and matched through these runs with equi-joins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from seatwright.operators.frames import aggregate, extend, union_by_name
from seatwright.operators.joins import lookup
from seatwright.operators.sequences import with_running_totals
from seatwright.session import run_concurrently
from seatwright.sources.schemas import BLOCK_KEY, CELL_KEY
from seatwright.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXTRA_CLASS = 0
"""Sentinel value of ``free`` that marks a class that must be added."""

# A run assigns blocks `first` to `last` of one `size` to classes with `free` free seats, starting at `first_room`.
_RUN_FIELDS = ("size", "first", "last", "free", "first_room", "per_room")
_RUNS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _RUN_FIELDS]))


def assign_blocks_to_classes(
    unassigned_blocks: DataFrame, classes: DataFrame, class_size: int, highest_id: int
) -> DataFrame:
    """Assign each block, largest first, to the best-fitting class in its cell, adding an extra class if none fits.

    Extra classes get IDs after ``highest_id``. No block may be larger than ``class_size``.
    """
    blocks, available_classes = run_concurrently(
        unassigned_blocks.sparkSession,
        lambda: materialize(unassigned_blocks.select(*BLOCK_KEY, "size"), "homeless"),
        lambda: materialize(
            classes.where("free > 0").select("turma_id", *CELL_KEY, "free"), "rooms"
        ),
    )
    counts = aggregate(
        union_by_name(blocks, available_classes),
        [*CELL_KEY, "size", "free"],
        count="count(*)",
    )
    histograms = aggregate(
        counts,
        CELL_KEY,
        sizes="collect_list(array(size, count)) FILTER (WHERE size > 0)",
        gaps="collect_list(array(free, count)) FILTER (WHERE free > 0)",
    )

    def compute_runs(size_counts: pa.Array, free_seat_counts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(best_fit(*cell, class_size))
                for cell in zip(size_counts.to_pylist(), free_seat_counts.to_pylist())
            ],
            _RUNS_TYPE,
        )

    runs_col = F.arrow_udf(compute_runs, from_arrow_type(_RUNS_TYPE))("sizes", "gaps")
    runs = materialize(
        histograms.where("size(sizes) > 0").select(*CELL_KEY, F.inline_outer(runs_col)),
        "housing-runs",
    )

    numbered_blocks = with_running_totals(
        blocks, [*CELL_KEY, "size"], ["cluster"], {"ordinal": "1"}
    )
    block_runs = lookup(
        numbered_blocks,
        runs,
        [*CELL_KEY, "size"],
        "inner",
        spread_by="cluster",
        counted_by=blocks,
    )
    block_runs = block_runs.where("ordinal BETWEEN first AND last")
    assignments = materialize(
        extend(block_runs, room="first_room + (ordinal - first) DIV per_room"), "housed"
    )
    extra_classes = (
        assignments.where(f"free = {EXTRA_CLASS}")
        .select(*CELL_KEY, "free", "room")
        .distinct()
    )
    extra_classes = with_running_totals(
        extra_classes, [], [*CELL_KEY, "room"], {"number": "1"}, stored=False
    )
    class_ids = union_by_name(
        with_running_totals(
            available_classes, [*CELL_KEY, "free"], ["turma_id"], {"room": "1"}
        ),
        extend(extra_classes, turma_id=f"{highest_id}L + number"),
    )
    return assignments.join(class_ids, [*CELL_KEY, "free", "room"]).select(
        *BLOCK_KEY, "size", "turma_id"
    )


def best_fit(
    size_counts: list[list[int]], free_seat_counts: list[list[int]], class_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield the assignment runs for one cell, given its histograms of block sizes and free seats per class."""
    # Groups of equivalent classes: (remaining seats, initial free seats, first class number, class count).
    groups = [(free, free, 1, count) for free, count in free_seat_counts] + [
        (class_size, EXTRA_CLASS, 1, sys.maxsize)
    ]
    for size, block_count in sorted(size_counts, reverse=True):
        assigned_count = 0
        while assigned_count < block_count:
            group = min(
                (group for group in groups if group[0] >= size),
                key=lambda g: (g[0], -g[1], g[2]),
            )
            remaining_seats, free, first_class, class_count = group
            blocks_per_class = min(
                remaining_seats // size, block_count - assigned_count
            )
            classes_used = min(
                class_count, (block_count - assigned_count) // blocks_per_class
            )
            yield size, assigned_count + 1, assigned_count + classes_used * blocks_per_class, free, first_class, blocks_per_class
            assigned_count += classes_used * blocks_per_class
            groups.remove(group)
            groups.append(
                (
                    remaining_seats - blocks_per_class * size,
                    free,
                    first_class,
                    classes_used,
                )
            )
            if classes_used < class_count:
                groups.append(
                    (
                        remaining_seats,
                        free,
                        first_class + classes_used,
                        class_count - classes_used,
                    )
                )
