"""Improve a greedy plan to an optimal one by changing the funding of a few tranches.

A *move* changes the funding of one tranche. Its *loss* is its reduced cost at the greedy plan's shadow price, and
is never negative. A solution is a set of moves. Its gap to the upper bound is the sum of its losses plus the value
of the unspent budget at that price, so a solution whose gap is within an *allowance* can only use low-loss moves.

Spark computes, for every move, a lower bound on the loss of a solution that includes it. The search filters moves
by the allowance and combines them exactly (:mod:`seatwright.operators.frontiers`). If the best solution's gap is
within the allowance, it is optimal; otherwise the allowance is increased. Nothing is capped or approximated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from fractions import Fraction
from math import ceil, gcd
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from seatwright.functions.scoring import plan_cost
from seatwright.operators import frontiers
from seatwright.operators.frames import aggregate, extend, union_by_name
from seatwright.operators.sequences import (
    SizeEstimate,
    top_n_per_group,
    with_running_totals,
)
from seatwright.operators.tranches import TRANCHE_KEYS
from seatwright.settings import Settings
from seatwright.sources.scratch import materialize

# Losses are only used for pruning. They are reduced by this relative tolerance so float error never over-prunes.
_FLOAT_TOLERANCE = 1e-12
_INITIAL_MOVE_LIMIT = 512
_GROWTH_FACTOR = 4
_MOVE_TYPE_KEYS = ["budget", "extra_cost", "extra_classes"]


class GreedyPlan(NamedTuple):
    """The greedy plan for a budget: unspent amount, shadow price, and cutoff in the funding order as SQL."""

    budget: int
    slack: int
    price: Fraction
    cutoff: str


class ExchangeResult(NamedTuple):
    """The score gain per budget and the selected ``moves``, which is None if no budget has candidate moves."""

    gains: dict[int, int]
    moves: DataFrame | None


def find_best_exchanges(
    tranches: DataFrame,
    plans: Iterable[GreedyPlan],
    settings: Settings,
    tranche_count: int,
) -> ExchangeResult:
    """Find the moves that make each greedy plan optimal. ``tranche_count`` may be an estimate."""
    searches = {plan.budget: _SearchState(plan) for plan in plans}
    moves = _generate_candidate_moves(
        tranches, [search.plan for search in searches.values()], settings
    )
    moves = materialize(_with_min_loss(moves, settings, tranche_count), "moves")
    bands = aggregate(
        extend(moves, band="ceil(log2(least_loss + 1))"),
        [*_MOVE_TYPE_KEYS, "band"],
        moves="count(*)",
        loss="min(loss)",
        least_loss="min(least_loss)",
    )
    for band in sorted(bands.collect()):
        searches[band.budget].bands[band.extra_cost, band.extra_classes].append(band)

    selected_moves, move_limit = [], _INITIAL_MOVE_LIMIT
    pending = [search for search in searches.values() if search.bands]
    while pending:
        solutions = materialize(
            frontiers.best_picks(
                moves, [search.widen(move_limit) for search in pending]
            ),
            "picks",
        )
        for budget, gain in solutions.select("budget", "gain").collect():
            searches[budget].gain = gain
        solved_budgets = [search.plan.budget for search in pending if search.is_proven]
        selected_moves.append(
            solutions.filter(solutions["budget"].isin(solved_budgets)).selectExpr(
                "budget", "inline(picks)"
            )
        )
        pending, move_limit = [
            search for search in pending if not search.is_proven
        ], move_limit * _GROWTH_FACTOR
    return ExchangeResult(
        {budget: search.gain for budget, search in searches.items()},
        union_by_name(*selected_moves) if selected_moves else None,
    )


def _generate_candidate_moves(
    tranches: DataFrame, plans: list[GreedyPlan], settings: Settings
) -> DataFrame:
    """Generate every move whose loss is at most the value of the unspent budget at the shadow price."""
    plan_structs = ", ".join(
        f"struct({budget}L AS budget, {slack}L AS slack, {float(price)!r}D AS price, {cutoff} AS cutoff)"
        for budget, slack, price, cutoff in plans
    )
    is_funded = f"struct(s.urgency, s.urgency_fraction, {', '.join(TRANCHE_KEYS)}, s.taken) < cutoff"
    funded_count = f"INT(coalesce(array_max(filter(steps, s -> {is_funded}).taken), 0))"
    baseline = extend(
        tranches.selectExpr("*", f"inline(array({plan_structs}))"), held=funded_count
    )

    classes = "opens * (least(taken, 1) - least(held, 1))"
    gain = "(gain - gains[held])"
    cost = plan_cost(settings, "taken - held", classes)
    loss = f"floor(greatest(price * {cost} - {gain} - {_FLOAT_TOLERANCE}D * (price * abs({cost}) + abs({gain})), 0))"
    alternatives = f"""transform(gains, (gain, taken) -> struct(
        BIGINT(taken - held) AS extra_admitted, {classes} AS extra_classes, {cost} AS extra_cost,
        {gain} AS extra_gain, {loss} AS loss))"""
    is_eligible = (
        "true"
        if settings.student_cost
        else "held + m.extra_admitted IN (0, size(gains) - 1)"
    )
    is_candidate = f"m.extra_cost <> 0 AND m.loss <= price * slack * {1 + _FLOAT_TOLERANCE}D AND {is_eligible}"
    with_moves = extend(baseline, moves=f"filter({alternatives}, m -> {is_candidate})")
    with_min_losses = extend(
        with_moves,
        tranche_loss="array_min(moves.loss)",
        class_loss="array_min(filter(moves, m -> m.extra_classes <> 0).loss)",
    )
    # Use inline_outer: with inline, Spark would evaluate each array a second time to check whether it is empty.
    moves = with_min_losses.selectExpr(
        "budget", *TRANCHE_KEYS, "tranche_loss", "class_loss", "inline_outer(moves)"
    )
    return moves.filter("loss IS NOT NULL")


def _with_min_loss(
    moves: DataFrame, settings: Settings, tranche_count: int
) -> DataFrame:
    """Add each move's rank within its type (``place``) and the ``least_loss`` of an optimal solution that includes it.

    Such a solution also changes the tranche of every better move of that type, or it would use that move instead.
    It also has fewer than 2W moves, where W is the cost of a full class divided by the GCD of the class and student
    costs: with that many, a subset would have zero net cost and could be removed without loss (Eisenbrand and
    Weismantel, *Proximity Results and Faster Algorithms for Integer Programming Using the Steinitz Lemma*, 2018).
    """
    full_class_cost = settings.class_cost + settings.class_size * settings.student_cost
    max_moves = 2 * full_class_cost // gcd(settings.class_cost, settings.student_cost)
    # Break ties in favor of adding to an earlier tranche or removing from a later one.
    order_by = [
        "-extra_gain",
        *(f"IF(extra_cost > 0, {column}, ~{column})" for column in TRANCHE_KEYS),
    ]
    ranked = top_n_per_group(moves, _MOVE_TYPE_KEYS, order_by, max_moves, "place")
    size_estimate = SizeEstimate(tranche_count, min(tranche_count, max_moves))
    totals = {"forced": "CAST(tranche_loss AS DECIMAL(20))"}
    cumulative = with_running_totals(
        ranked, _MOVE_TYPE_KEYS, ["place"], totals, size_estimate, stored=False
    )
    return extend(cumulative, least_loss="forced - tranche_loss + loss").drop(
        "forced", "tranche_loss"
    )


@dataclass
class _SearchState:
    """Search state for one budget. ``bands`` holds a log-scale histogram of ``least_loss`` per move type."""

    plan: GreedyPlan
    bands: dict[tuple[int, int], list[Row]] = field(
        default_factory=lambda: defaultdict(list)
    )
    allowance: int = -1
    gain: int = 0

    @property
    def shortfall(self) -> int:
        return ceil(self.plan.price * self.plan.slack) - self.gain

    @property
    def is_proven(self) -> bool:
        return self.shortfall <= self.allowance

    def widen(self, move_limit: int) -> frontiers.SearchLimits:
        """Increase the allowance as far as ``move_limit`` permits, but at least to the next band."""
        edges = {2**band.band - 1 for bands in self.bands.values() for band in bands}
        allowances = [
            *sorted(edge for edge in edges if self.allowance < edge < self.shortfall),
            self.shortfall,
        ]
        limits = self._limits(allowances[0])
        for next_limits in map(self._limits, allowances[1:]):
            if next_limits.moves > max(move_limit, limits.moves):
                break
            limits = next_limits
        self.allowance = limits.allowance
        return limits

    def _limits(self, allowance: int) -> frontiers.SearchLimits:
        eligible_bands = {
            move_type: [band for band in bands if band.least_loss <= allowance]
            for move_type, bands in self.bands.items()
        }
        move_limits = {
            move_type: _count_allowed_moves(bands, allowance)
            for move_type, bands in eligible_bands.items()
        }
        for _ in range(2):
            move_limits = _balance_move_limits(move_limits, self.plan.slack)
        max_rank = sum(move_limits.values())
        return frontiers.SearchLimits(
            self.plan.budget,
            self.plan.slack,
            allowance,
            max_rank,
            lowest_cost=sum(
                count * cost for (cost, _), count in move_limits.items() if cost < 0
            ),
            highest_cost=sum(
                count * cost for (cost, _), count in move_limits.items() if cost > 0
            ),
            moves=sum(
                min(sum(band.moves for band in bands), max_rank)
                for bands in eligible_bands.values()
            ),
        )


def _count_allowed_moves(bands: list[Row], allowance: int) -> int:
    """Count how many moves of one type can be combined within the allowance."""
    total = 0
    for band in bands:
        count = min(band.moves, allowance // band.loss) if band.loss else band.moves
        total = total + count
        allowance = allowance - count * band.loss
    return total


def _balance_move_limits(
    move_limits: dict[tuple[int, int], int], slack: int
) -> dict[tuple[int, int], int]:
    """Cap the count of each move type at what the slack and moves of the opposite cost sign can offset.

    An optimal solution never contains both a move and its inverse, or adds seats to one open class while removing
    seats from another, since those would cancel out. This keeps the search small when many tranches tie at the cutoff.
    """
    cost_totals = defaultdict(int)
    for (cost, classes), count in move_limits.items():
        cost_totals[cost > 0, classes != 0] += count * abs(cost)
    capped_limits = {}
    for (cost, classes), count in move_limits.items():
        offsetting_cost = cost_totals[cost < 0, True] + (slack if cost > 0 else 0)
        if classes:
            offsetting_cost += cost_totals[cost < 0, False] - move_limits.get(
                (-cost, -classes), 0
            ) * abs(cost)
        capped_limits[cost, classes] = min(count, offsetting_cost // abs(cost))
    return capped_limits
