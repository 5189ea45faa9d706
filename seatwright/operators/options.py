"""Compute the minimum requirements and admission options for each cell (school and grade).

Classes in a cell are interchangeable and every applicant costs the same, so each cell has one decision variable:
how many applicants to admit from the front of its queue. This avoids a cross join of students and classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seatwright.functions.scoring import Weights, ceil_div, plan_cost
from seatwright.operators.classes import (
    COUNT_COLUMNS,
    count_by_cell,
    with_candidates,
    with_demand,
)
from seatwright.operators.frames import aggregate, extend, union_by_name, sum_measures
from seatwright.operators.joins import lookup
from seatwright.operators.packing import (
    BLOCK_MEASURES,
    count_blocks_by_size,
    with_layout,
)
from seatwright.settings import Settings
from seatwright.sources.schemas import CELL_KEY

OPTION_COLUMNS = ["admitted", "classes", "cost", "score"]

CELL_ATTRIBUTES = [
    "class_size",
    "enrolled",
    "applicants",
    "min_classes",
    "min_cost",
    "room",
]
"""Cell-level columns included in every option row."""


def describe_cells(
    blocks: DataFrame,
    applicants: DataFrame,
    classes: DataFrame,
    settings: Settings,
    class_sizes: Sequence[int],
) -> DataFrame:
    """Return one row per non-empty cell and class size, with demand, candidates, packing and ``status``.

    ``min_cost`` is the cost of seating only enrolled students, and ``room`` is the maximum number of applicants
    that can also be admitted. ``room`` is null if the cell cannot seat its enrolled students.
    """
    counts = union_by_name(
        count_blocks_by_size(blocks, max(class_sizes)),
        count_by_cell(None, applicants, classes),
    )
    cells = aggregate(
        counts, CELL_KEY, **sum_measures(*COUNT_COLUMNS), **BLOCK_MEASURES
    ).filter("enrolled + applicants > 0")
    cells_by_class_size = extend(
        cells,
        class_size=f"explode(array({', '.join(f'{size}L' for size in class_sizes)}))",
    )
    return extend(
        with_layout(with_candidates(with_demand(cells_by_class_size, settings))),
        status="""CASE WHEN largest_block > class_size THEN 'block_too_large'
                       WHEN min_classes > candidates THEN 'too_few_classes'
                       ELSE 'ok' END""",
        min_cost=plan_cost(settings, "enrolled", "min_classes"),
        room="IF(min_classes <= candidates, least(applicants, try_multiply(candidates, class_size) - enrolled), NULL)",
    )


def filter_plannable_cells(cells: DataFrame) -> DataFrame:
    """Return the cells that can seat all their enrolled students."""
    return cells.filter("status = 'ok'").selectExpr(*CELL_KEY, *CELL_ATTRIBUTES)


def join_queue_to_cells(queue: DataFrame, cells: DataFrame) -> DataFrame:
    """Left-join queued applicants to their cell. ``cells`` must include the ``applicants`` column."""
    return lookup(queue, cells, CELL_KEY, counted_by="applicants")


def filter_admissible(queue: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the queued applicants that fit within their cell's capacity, with the cell's attributes."""
    return join_queue_to_cells(
        queue, cells.selectExpr(*CELL_KEY, *CELL_ATTRIBUTES)
    ).filter("queue_place <= room")


def with_classes_and_cost(choices: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``classes`` and ``cost`` columns derived from ``admitted``."""
    classes_expr = (
        f"greatest(min_classes, {ceil_div('enrolled + admitted', 'class_size')})"
    )
    return extend(
        choices,
        classes=classes_expr,
        cost=plan_cost(settings, "enrolled + admitted", classes_expr),
    )


def admission_options(
    queue: DataFrame, cells: DataFrame, weights: Weights, settings: Settings
) -> DataFrame:
    """Return one row per plannable cell and possible admission count, from 0 to ``room``."""
    nonzero_choices = filter_admissible(queue, cells).selectExpr(
        *CELL_KEY, *CELL_ATTRIBUTES, "queue_place AS admitted", "rank_total"
    )
    choices = nonzero_choices.unionByName(
        extend(filter_plannable_cells(cells), admitted="0L", rank_total="0L")
    )
    score_expr = weights.score(
        "enrolled", "rank_total", "classes * class_size - enrolled - admitted"
    )
    return extend(with_classes_and_cost(choices, settings), score=score_expr)


def best_options(options: DataFrame, weights: Weights) -> DataFrame:
    """Return each cell's highest-scoring option. Ties go to the cheaper one, then to the one that admits more."""
    if weights.empty_seat >= 0:
        # Filling a free seat always improves the score, so the optimum has full classes or admits 0 or `room`.
        options = options.filter(
            "(enrolled + admitted) % class_size = 0 OR admitted IN (0, room)"
        )
    best_per_cell = aggregate(
        options,
        [*CELL_KEY, *CELL_ATTRIBUTES],
        best="max(struct(score, -cost AS saving, admitted, classes))",
    )
    return best_per_cell.selectExpr(
        *CELL_KEY,
        *CELL_ATTRIBUTES,
        "best.admitted",
        "best.classes",
        "-best.saving AS cost",
        "best.score",
    )
