"""Group former classmates into blocks and bin-pack the blocks into the fewest classes.

Blocks of equal size are interchangeable, so each cell (school and grade) is reduced to a block size histogram with at
most one entry per seat in a class. Only histograms that need multiple classes are solved in the Python UDF. The result
is a short list of *runs*, from which the class of each block, and later of each applicant, is computed row by row.
No task has to hold an entire cell in memory.
"""

from __future__ import annotations

import json
import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from seatwright.operators import bin_packing
from seatwright.operators.bin_packing import count_classes, dot, solve_bin_packing
from seatwright.operators.frames import aggregate, extend
from seatwright.operators.joins import lookup
from seatwright.operators.sequences import SizeEstimate, with_running_totals
from seatwright.sources.schemas import BLOCK_KEY, CELL_KEY

# Pickle the UDF modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(bin_packing)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FREE_SEAT = 0
"""Sentinel ``item_size`` for runs of seats not occupied by a block."""

# A run assigns items `first` to `last` of one size to consecutive classes starting at `first_slot`, `per_class` each.
_RUN_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("item_size", "first", "last", "first_slot", "per_class")
    ]
)
_LAYOUT_TYPE = pa.struct([("min_classes", pa.int64()), ("runs", pa.list_(_RUN_TYPE))])

BLOCK_MEASURES = {
    "blocks": "coalesce(sum(blocks), 0)",
    "largest_block": "coalesce(max(largest_block), 0)",
    "histogram": "sort_array(collect_list(IF(blocks > 0, array(size, blocks), NULL)), false)",
}
"""Aggregate expressions that reduce the output of :func:`count_blocks_by_size` to one row per cell."""


def build_cohort_blocks(enrolled: DataFrame) -> DataFrame:
    """Group former classmates in the same cell into blocks, with their ``size`` and ``with_cpf`` counts."""
    return aggregate(enrolled, BLOCK_KEY, size="count(*)", with_cpf="count_if(has_cpf)")


def count_blocks_by_size(blocks: DataFrame, class_size: int) -> DataFrame:
    """Count blocks per cell and size. Oversized blocks share one bucket, which bounds the rows per cell."""
    clamped = blocks.selectExpr(
        *CELL_KEY, f"least(size - 1, {class_size}L) + 1 AS size", "size AS students"
    )
    return aggregate(
        clamped,
        [*CELL_KEY, "size"],
        blocks="count(*)",
        enrolled="sum(students)",
        largest_block="max(students)",
    )


def with_layout(cells: DataFrame) -> DataFrame:
    """Derive ``min_classes`` and ``runs`` from ``histogram`` and ``class_size``; both null if a block is oversized."""
    sized = extend(
        cells,
        spare="class_size - aggregate(histogram, 0L, (seats, entry) -> seats + entry[0] * entry[1])",
    )
    needs_solver = "spare < 0 AND histogram[0][0] <= class_size"
    pack_udf = F.arrow_udf(_pack_batch, from_arrow_type(_LAYOUT_TYPE))
    problem_json = F.expr(
        f"IF({needs_solver}, to_json(struct(histogram, class_size)), NULL)"
    )
    packed = sized.withColumn("layout", pack_udf(problem_json))

    class_count = "BIGINT(spare < class_size)"
    free_seats = f"spare * {class_count}"
    single_class_runs = f"""filter(concat(
        transform(histogram, entry -> array(entry[0], 1, entry[1], 1, entry[1])),
        array(array({FREE_SEAT}, 1, {free_seats}, 1, {free_seats})),
        array(array({FREE_SEAT}, {free_seats} + 1, {sys.maxsize}, {class_count} + 1, class_size))), run -> run[4] > 0)"""
    run_fields = ", ".join(
        f"run[{index}] AS {field.name}" for index, field in enumerate(_RUN_TYPE)
    )
    return packed.selectExpr(
        "* EXCEPT (histogram, spare, layout)",
        f"IF(spare >= 0, {class_count}, layout.min_classes) AS min_classes",
        f"IF(spare >= 0, transform({single_class_runs}, run -> struct({run_fields})), layout.runs) AS runs",
    )


def _pack_batch(problems: pa.Array) -> pa.Array:
    encoded = problems.dictionary_encode()
    layouts = [
        _layout(**json.loads(problem)) for problem in encoded.dictionary.to_pylist()
    ]
    return pa.array(layouts, _LAYOUT_TYPE).take(encoded.indices)


def _layout(histogram: list[list[int]], class_size: int) -> tuple:
    sizes = tuple(size for size, _ in histogram)
    packing = solve_bin_packing(
        sizes, tuple(count for _, count in histogram), class_size
    )
    runs, assigned, slot = [], Counter(), 1
    for pattern, class_count in packing:
        for size, per_class in (
            *zip(sizes, pattern),
            (FREE_SEAT, class_size - dot(sizes, pattern)),
        ):
            if per_class:
                runs.append(
                    (
                        size,
                        assigned[size] + 1,
                        assigned[size] + per_class * class_count,
                        slot,
                        per_class,
                    )
                )
                assigned[size] += per_class * class_count
        slot += class_count
    overflow_run = (FREE_SEAT, assigned[FREE_SEAT] + 1, sys.maxsize, slot, class_size)
    return count_classes(packing), [*runs, overflow_run]


def with_slot(items_and_runs: DataFrame, size: str | int, ordinal: str) -> DataFrame:
    """Filter to the run that matches each item's ``size`` and ``ordinal``, and add the resulting ``slot``."""
    matched = items_and_runs.where(
        f"item_size IS NULL OR (item_size = {size} AND {ordinal} BETWEEN first AND last)"
    )
    return extend(matched, slot=f"first_slot + ({ordinal} - first) DIV per_class")


def place_blocks(
    blocks: DataFrame, cells: DataFrame, size_estimate: SizeEstimate
) -> DataFrame:
    """Join each block to its cell and add its ``slot``, which is null if the cell has no packing."""
    numbered = with_running_totals(
        blocks,
        [*CELL_KEY, "size"],
        ["cluster"],
        {"ordinal": "1"},
        size_estimate,
        stored=False,
    )
    runs = cells.selectExpr("* EXCEPT (runs)", "inline_outer(runs)")
    return with_slot(
        lookup(numbered, runs, CELL_KEY, spread_by="cluster", counted_by="blocks"),
        "size",
        "ordinal",
    )
