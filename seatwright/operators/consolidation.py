"""Consolidate blocks into fewer classes across the network while moving as few students as possible.

For each cell that uses more classes than it needs, the cost of emptying the surplus is computed from a histogram of its
class compositions. The cheapest options across all cells are selected. Each selected cell then lists the outgoing blocks
and incoming block sizes for each composition (``kind``). Blocks and openings are numbered within each size and matched
with an equi-join, so no task has to hold an entire cell.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from seatwright.operators import bin_packing, rearranging
from seatwright.operators.frames import aggregate
from seatwright.operators.joins import lookup
from seatwright.operators.rearranging import (
    Blocks,
    layout,
    compute_consolidation_costs,
    turnover,
)
from seatwright.operators.sequences import with_running_totals
from seatwright.sources.schemas import BLOCK_KEY, CELL_KEY
from seatwright.sources.scratch import materialize

# Pickle the UDF modules by value so that executors do not need this package installed.
for module in (bin_packing, rearranging, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)

_LOTS_SCHEMA = "lot BIGINT, classes BIGINT, moved BIGINT"
# A run covers classes `first` to `last` of one `kind`. Each loses the blocks at the indices in `leaving` and
# receives blocks of the sizes in `arriving`.
_RUNS_SCHEMA = (
    "kind BIGINT, first BIGINT, last BIGINT, leaving ARRAY<INT>, arriving ARRAY<BIGINT>"
)
_MOVES_PER_CLASS_SQL = "floor(1e9 * moved / classes)"


def consolidate_classes(
    assignments: DataFrame, cells: DataFrame, classes_to_empty: int, class_size: int
) -> DataFrame:
    """Reassign blocks to empty at least ``classes_to_empty`` classes, as far as each cell's ``min_classes`` allows.

    The cost of moving a block is its ``staying`` student count. Lots (groups of classes emptied together) are
    selected greedily by cost per class. This is optimal unless the last lot is only partly needed and is cheap
    only when taken in full.
    """
    members_sql = "sort_array(collect_list(struct(size, staying, cluster)), false)"
    rooms = aggregate(assignments, [*CELL_KEY, "turma_id"], members=members_sql)
    rooms = materialize(
        rooms.selectExpr(
            "*", "transform(members, m -> array(m.size, m.staying)) AS blocks"
        ),
        "rooms",
    )
    compositions = materialize(
        aggregate(rooms, [*CELL_KEY, "blocks"], kind="min(turma_id)", count="count(*)"),
        "kinds",
    )
    cell_usage = aggregate(
        compositions,
        CELL_KEY,
        histogram="collect_list(struct(kind, blocks, count))",
        used="sum(count)",
    )
    surplus_cells = materialize(
        cell_usage.join(cells.select(*CELL_KEY, "min_classes"), CELL_KEY).where(
            "used > min_classes"
        ),
        "loose-cells",
    )

    lots = materialize(
        surplus_cells.select(
            *CELL_KEY,
            _apply_cell_solver(
                _generate_lots, _LOTS_SCHEMA, "used - min_classes", class_size
            ),
        ),
        "lots",
    )
    ranked_lots = with_running_totals(
        lots, [], [_MOVES_PER_CLASS_SQL, *CELL_KEY, "lot"], {"total": "classes"}
    )
    selected_lots = ranked_lots.where(f"total - classes < {classes_to_empty}L")
    cell_quotas = aggregate(
        selected_lots,
        CELL_KEY,
        share=f"sum(classes - greatest(total - {classes_to_empty}L, 0))",
    )
    runs = materialize(
        surplus_cells.join(cell_quotas, CELL_KEY).select(
            _apply_cell_solver(_generate_runs, _RUNS_SCHEMA, "share", class_size)
        ),
        "turnover",
    )

    affected_compositions = materialize(
        compositions.join(runs, "kind", "left_semi"), "touched-kinds"
    )
    affected_rooms = lookup(
        rooms,
        affected_compositions,
        [*CELL_KEY, "blocks"],
        "inner",
        spread_by="turma_id",
        counted_by="count",
    )
    numbered_rooms = with_running_totals(
        materialize(affected_rooms.drop("count"), "touched-rooms"),
        ["kind"],
        ["turma_id"],
        {"room": "1"},
    )
    changed_rooms = lookup(
        numbered_rooms, runs, ["kind"], "inner", spread_by="turma_id"
    ).where("room BETWEEN first AND last")
    moves = _match_block_moves(materialize(changed_rooms, "changed-rooms"))
    return assignments.join(moves, BLOCK_KEY, "left").selectExpr(
        *BLOCK_KEY, "size", "coalesce(new_id, turma_id) AS turma_id"
    )


def _match_block_moves(rooms: DataFrame) -> DataFrame:
    """Match the n-th outgoing block to the n-th opening within each cell and block size."""
    partition_keys = [*CELL_KEY, "size"]
    outgoing = rooms.selectExpr(
        *CELL_KEY, "inline(transform(leaving, place -> members[place]))"
    )
    openings = rooms.selectExpr(
        *CELL_KEY, "turma_id AS new_id", "posexplode(arriving) AS (place, size)"
    )
    outgoing = with_running_totals(
        outgoing, partition_keys, ["cluster"], {"ordinal": "1"}
    )
    openings = with_running_totals(
        openings, partition_keys, ["new_id", "place"], {"ordinal": "1"}
    )
    return outgoing.join(openings, [*partition_keys, "ordinal"]).select(
        *BLOCK_KEY, "new_id"
    )


def _apply_cell_solver(
    solver: Callable[..., Iterator[tuple]],
    schema_ddl: str,
    class_count_sql: str,
    class_size: int,
) -> Column:
    """Run ``solver`` as an Arrow UDF on each cell's ``histogram`` and class count, and explode the result into rows."""
    return_type = ArrayType(StructType.fromDDL(schema_ddl))
    arrow_type = to_arrow_type(return_type)

    def solve_batch(histograms: pa.Array, counts: pa.Array) -> pa.Array:
        inputs = zip(histograms.to_pylist(), counts.to_pylist())
        return pa.array(
            [list(solver(histogram, count, class_size)) for histogram, count in inputs],
            arrow_type,
        )

    return F.inline_outer(
        F.arrow_udf(solve_batch, return_type)("histogram", F.expr(class_count_sql))
    )


def _histogram_to_dict(histogram: list[dict], field: str) -> dict[Blocks, int]:
    return {tuple(map(tuple, entry["blocks"])): entry[field] for entry in histogram}


def _generate_lots(
    histogram: list[dict], most: int, class_size: int
) -> Iterator[tuple]:
    for lot, (classes, moved) in enumerate(
        compute_consolidation_costs(
            _histogram_to_dict(histogram, "count"), most, class_size
        )
    ):
        yield lot, classes, moved


def _generate_runs(
    histogram: list[dict], emptied: int, class_size: int
) -> Iterator[tuple]:
    composition_ids = _histogram_to_dict(histogram, "kind")
    offsets = Counter()
    for (blocks, sizes), count in sorted(
        layout(_histogram_to_dict(histogram, "count"), emptied, class_size).items()
    ):
        outgoing, incoming = turnover(blocks, sizes)
        if outgoing or incoming:
            yield composition_ids[blocks], offsets[blocks] + 1, offsets[
                blocks
            ] + count, outgoing, incoming
            offsets[blocks] += count
