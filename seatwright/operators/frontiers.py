"""Find the optimal set of moves, at most one per tranche, by merging Pareto frontiers in a binary tree.

The *frontier* of a group of tranches holds the solutions (sets of moves) that gain more than every cheaper one.
Each leaf receives a few hundred moves and builds its frontier independently. Sibling frontiers are then merged by a
join, level by level. Tranches that can open or close a class and those that can only change seats form separate
subtrees, which keeps both frontiers small. At the root, each solution from the first subtree is paired with the
most expensive solution from the second that fits the budget.

A solution's ``rank`` is its tie-break order within its frontier: more admitted in the earliest tranche comes first.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.operators.frames import aggregate, extend, create_summary_df
from seatwright.operators.sequences import SizeEstimate, with_running_totals
from seatwright.operators.tranches import TRANCHE_KEYS
from seatwright.session import get_shuffle_partitions
from seatwright.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_KEYS = ["budget", "node"]
_BOUND_COLUMNS = ["slack", "allowance", "lowest_cost", "highest_cost"]
_SUM_COLUMNS = ["cost", "gain", "loss"]
_PICK_COLUMNS = [*TRANCHE_KEYS, "extra_admitted", "extra_gain"]
_STATE_SCHEMA = ", ".join(
    f"{name} BIGINT" for name in [*_NODE_KEYS, *_BOUND_COLUMNS, *_SUM_COLUMNS, "rank"]
)
_PICKS_SCHEMA = (
    f"picks ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in _PICK_COLUMNS)}>>"
)


class SearchLimits(NamedTuple):
    """Bounds for one search. Eligible moves have ``place <= places`` and ``least_loss <= allowance``.

    ``moves`` is an upper bound on their count. Every subset of the optimal solution costs between
    ``lowest_cost`` and ``highest_cost``.
    """

    budget: int
    slack: int
    allowance: int
    places: int
    lowest_cost: int
    highest_cost: int
    moves: int


def best_picks(
    moves: DataFrame, searches: Sequence[SearchLimits], leaf_moves: int = 512
) -> DataFrame:
    """Return, for each ``budget``, the moves (``picks``) with the highest total ``gain`` at a cost within its slack.

    Ties go to the cheaper solution, then to the one that admits more in the earliest tranche.
    """
    limits = create_summary_df(
        moves.sparkSession,
        searches,
        ", ".join(f"{name} BIGINT" for name in SearchLimits._fields),
    )
    eligible_moves = moves.join(F.broadcast(limits), "budget").filter(
        "least_loss <= allowance AND place <= places"
    )
    subtree_expr = "IF(class_loss <= allowance, 1L, 0L) AS node"
    candidates = eligible_moves.selectExpr(
        "budget", subtree_expr, *_PICK_COLUMNS, "extra_cost", "loss"
    )
    size_estimate = SizeEstimate(
        sum(search.moves for search in searches),
        max(search.moves for search in searches),
    )
    depth = (max(size_estimate.largest_group - 1, 0) // leaf_moves).bit_length()

    leaves = limits.selectExpr(
        "budget", f"explode(sequence(0L, {(2 << depth) - 1})) AS node", *_BOUND_COLUMNS
    )
    assigned_moves = (
        _assign_leaves(candidates, depth, leaf_moves, size_estimate)
        if depth
        else candidates
    )
    num_partitions = min(
        get_shuffle_partitions(moves.sparkSession), len(searches) * (4 << depth)
    )
    leaves, assigned_moves = (
        df.repartition(num_partitions, *_NODE_KEYS).groupBy(*_NODE_KEYS)
        for df in (leaves, assigned_moves)
    )
    levels = [
        materialize(
            leaves.cogroup(assigned_moves).applyInArrow(
                leaf_frontier, f"{_STATE_SCHEMA}, {_PICKS_SCHEMA}"
            ),
            "frontiers",
        )
    ]
    for level in range(depth):
        levels.append(materialize(_merge(levels[-1], tiles=4 << level), "frontiers"))

    selected = _select_best_roots(levels[-1])
    for states in reversed(levels[1:]):
        selected = selected.join(states, [*_NODE_KEYS, "rank"]).selectExpr(
            "budget", "total", "candidate", "inline(parts)"
        )
    leaf_solutions = selected.join(levels[0], [*_NODE_KEYS, "rank"])
    solutions = aggregate(
        leaf_solutions,
        ["budget", "total", "candidate"],
        picks="sort_array(flatten(collect_list(picks)))",
    )
    return aggregate(
        solutions,
        ["budget"],
        gain="max(total)",
        picks=f"max_by(picks, {_tiebreak_sql('picks')})",
    )


def _assign_leaves(
    candidates: DataFrame, depth: int, leaf_moves: int, size_estimate: SizeEstimate
) -> DataFrame:
    """Assign each subtree's tranches to its leaves in key order, so every node covers a contiguous range."""
    moves_expr = "collect_list(struct(extra_admitted, extra_gain, extra_cost, loss))"
    tranches = aggregate(candidates, [*_NODE_KEYS, *TRANCHE_KEYS], moves=moves_expr)
    cumulative = with_running_totals(
        tranches,
        _NODE_KEYS,
        TRANCHE_KEYS,
        {"so_far": "size(moves)"},
        size_estimate,
        stored=False,
    )
    leaf = f"shiftleft(node, {depth}) + (so_far - 1) DIV {leaf_moves} AS node"
    return cumulative.selectExpr("budget", leaf, *TRANCHE_KEYS, "inline(moves)")


def _merge(states: DataFrame, tiles: int) -> DataFrame:
    """Merge sibling frontiers into their parent's. ``parts`` references each solution's two child solutions."""
    state_struct = f"struct(node, rank, {', '.join(_SUM_COLUMNS)})"
    parent_keys = ["budget", "node DIV 2 AS node"]
    left = states.filter("node % 2 = 0").selectExpr(
        *parent_keys, *_BOUND_COLUMNS, f"{state_struct} AS a", f"rank % {tiles} AS tile"
    )
    explode_tiles = f"explode(sequence(0L, {tiles - 1})) AS tile"
    right = states.filter("node % 2 = 1").selectExpr(
        *parent_keys, f"{state_struct} AS b", explode_tiles
    )
    pairs = left.repartition(
        get_shuffle_partitions(states.sparkSession), *_NODE_KEYS, "tile"
    ).join(right, [*_NODE_KEYS, "tile"])
    pairs = extend(pairs, **{name: f"a.{name} + b.{name}" for name in _SUM_COLUMNS})
    feasible = pairs.filter(
        "loss <= allowance AND cost BETWEEN lowest_cost AND highest_cost"
    )
    best_expr = "min(struct(-gain AS forgone, a.rank AS early, b.rank AS late, loss))"
    best_per_cost = aggregate(
        feasible, [*_NODE_KEYS, *_BOUND_COLUMNS, "cost"], best=best_expr
    ).selectExpr("*", "-best.forgone AS gain")

    lower_cost_window = "PARTITION BY budget, node ORDER BY cost ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    frontier = extend(
        best_per_cost, record=f"max(gain) OVER ({lower_cost_window})"
    ).filter("record IS NULL OR gain > record")
    return frontier.selectExpr(
        *_NODE_KEYS,
        *_BOUND_COLUMNS,
        "cost",
        "gain",
        "best.loss",
        "BIGINT(row_number() OVER (PARTITION BY budget, node ORDER BY best.early, best.late)) AS rank",
        "array(struct(2 * node AS node, best.early AS rank), struct(2 * node + 1 AS node, best.late AS rank)) AS parts",
    )


def _select_best_roots(states: DataFrame) -> DataFrame:
    """Return the two subtree solutions of every ``candidate`` with the highest ``total`` gain at the lowest cost."""
    within_budget_window = "PARTITION BY budget ORDER BY IF(node = 0, cost, slack - cost), node ROWS UNBOUNDED PRECEDING"
    paired = extend(
        states,
        seats=f"max(IF(node = 0, struct(cost, gain, rank), NULL)) OVER ({within_budget_window})",
    )
    rank_expr = "rank() OVER (PARTITION BY budget ORDER BY gain + seats.gain DESC, cost + seats.cost)"
    best_pairs = extend(
        paired.filter("node = 1 AND seats IS NOT NULL"), standing=rank_expr
    ).filter("standing = 1")
    parts_expr = (
        "array(struct(1L AS node, rank), struct(0L AS node, seats.rank)) AS parts"
    )
    candidates = best_pairs.selectExpr(
        "budget", "gain + seats.gain AS total", "rank AS candidate", parts_expr
    )
    return candidates.selectExpr("budget", "total", "candidate", "inline(parts)")


def _tiebreak_sql(picks: str) -> str:
    """Build a SQL sort key that is larger for the solution admitting more in the first tranche where two differ."""
    position = ", ".join(
        f"IF(m.extra_admitted > 0, ~m.{column}, m.{column})" for column in TRANCHE_KEYS
    )
    entries = f"transform({picks}, m -> array(BIGINT(sign(m.extra_admitted)), {position}, m.extra_admitted))"
    return f"array_append({entries}, array(0L))"


def leaf_frontier(leaf: pa.Table, moves: pa.Table) -> pa.Table:
    """Build a leaf's frontier by dynamic programming over its tranches in reverse, keeping solutions in rank order."""
    (limits,) = leaf.to_pylist()
    moves = moves.sort_by(
        [(name, "descending") for name in [*TRANCHE_KEYS, "extra_cost"]]
    )
    noop_index = len(moves)
    deltas = np.array(
        [
            np.append(moves[name].to_numpy(), 0)
            for name in ("extra_cost", "extra_gain", "loss")
        ]
    )
    tranche_keys = np.column_stack([moves[name].to_numpy() for name in TRANCHE_KEYS])
    states = np.zeros((3, 1), np.int64)
    backpointers = []
    for move_indices in np.split(
        np.arange(noop_index),
        np.flatnonzero(np.diff(tranche_keys, axis=0).any(axis=1)) + 1,
    ):
        options = np.insert(
            move_indices, np.count_nonzero(deltas[0, move_indices] > 0), noop_index
        )
        cost, gain, loss = next_states = (
            deltas[:, options, None] + states[:, None, :]
        ).reshape(3, -1)
        is_feasible = (
            (loss <= limits["allowance"])
            & (cost >= limits["lowest_cost"])
            & (cost <= limits["highest_cost"])
        )
        frontier_indices = np.flatnonzero(is_feasible)[
            np.lexsort((-gain[is_feasible], cost[is_feasible]))
        ]
        frontier_indices = np.sort(
            frontier_indices[
                np.append(
                    True, np.diff(np.maximum.accumulate(gain[frontier_indices])) > 0
                )
            ]
        )
        option, prev_state = np.divmod(
            frontier_indices.astype(np.int32), states.shape[1]
        )
        backpointers.append((options.astype(np.int32)[option], prev_state))
        states = next_states[:, frontier_indices]

    ranks = state = np.arange(states.shape[1])
    selected_indices = np.empty((len(ranks), len(backpointers)), np.int32)
    for column, (move, prev_state) in enumerate(reversed(backpointers)):
        selected_indices[:, column], state = move[state], prev_state[state]
    selected_moves = moves.select(_PICK_COLUMNS).take(
        selected_indices[selected_indices != noop_index]
    )
    selected_moves = pa.StructArray.from_arrays(
        [values.combine_chunks() for values in selected_moves.columns], _PICK_COLUMNS
    )
    picks = pa.ListArray.from_arrays(
        np.append(0, (selected_indices != noop_index).sum(axis=1).cumsum()),
        selected_moves,
    )
    constants = {name: np.full(len(ranks), value) for name, value in limits.items()}
    return pa.table(
        {**constants, **dict(zip(_SUM_COLUMNS, states)), "rank": ranks, "picks": picks}
    )
