"""Allocate one budget optimally across all schools and grades.

This is a multiple-choice knapsack problem, solved in three stages:

1. The queues are split into tranches and steps (:mod:`seatwright.operators.tranches`).
2. Steps are funded in descending order of score per unit cost until one does not fit. This greedy plan is
   less than one step short of the optimum, and the step at its cutoff determines the shadow price.
3. An exchange search over the few relevant tranches closes that gap (:mod:`seatwright.operators.exchange`).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import DataFrame, Row

from seatwright.errors import InvalidInput
from seatwright.functions.scoring import SCORE_TYPE, Weights
from seatwright.operators.exchange import (
    ExchangeResult,
    GreedyPlan,
    find_best_exchanges,
)
from seatwright.operators.frames import aggregate, extend, union_by_name, sum_measures
from seatwright.operators.options import (
    CELL_ATTRIBUTES,
    OPTION_COLUMNS,
    filter_plannable_cells,
    with_classes_and_cost,
)
from seatwright.operators.sequences import SizeEstimate, with_running_totals
from seatwright.operators.tranches import FUNDING_ORDER, TRANCHE_KEYS, build_tranches
from seatwright.settings import Settings
from seatwright.sources.schemas import CELL_KEY
from seatwright.sources.scratch import materialize


@dataclass(frozen=True)
class PlanTotals:
    """A plan's totals across all plannable cells."""

    admitted: int
    classes: int
    cost: int
    score: int

    def __add__(self, other: PlanTotals) -> PlanTotals:
        return PlanTotals(
            *(getattr(self, name) + getattr(other, name) for name in OPTION_COLUMNS)
        )

    @classmethod
    def of(cls, row: Row | None) -> PlanTotals:
        return cls(*(int(row[name]) if row else 0 for name in OPTION_COLUMNS))


@dataclass(frozen=True)
class GreedyCutoff:
    """The greedy plan for ``budget``. ``step`` is the first unfunded step, or None if all are funded."""

    budget: int
    cost: int
    score: int
    step: Row | None = None

    @property
    def price(self) -> Fraction:
        """The shadow price: the marginal score per additional unit of budget."""
        return Fraction(self.step.gain, self.step.cost) if self.step else Fraction(0)

    @property
    def upper_bound(self) -> int:
        """An upper bound on the score of any plan within the budget."""
        return self.score + floor(self.price * (self.budget - self.cost))

    def is_within(self, tolerance: float) -> bool:
        """Return whether this plan is provably within ``tolerance`` of optimal. 0 also requires exact tie-breaking."""
        max_gap = Fraction(tolerance) * min(abs(self.score), abs(self.upper_bound))
        return self.step is None or (
            tolerance > 0 and self.upper_bound - self.score <= max_gap
        )

    @property
    def position(self) -> str:
        """The step's sort key in the funding order, as a SQL struct."""
        return f"struct({', '.join(f'{self.step[name]}L AS {name}' for name in FUNDING_ORDER)})"


@dataclass(frozen=True)
class Selection:
    """One option per plannable cell, their total ``score``, and an upper bound on the score within ``budget``.

    The ``wanted`` column of ``choices`` is the number of applicants the cell would admit with an unlimited budget.
    """

    choices: DataFrame
    budget: int
    score: int
    upper_bound: int


class FundingOptimizer:
    """Compute the optimal plan for any budget from a school network's tranches, which are materialized once.

    ``minimum`` holds the totals for seating only enrolled students, and ``full`` those of the unconstrained optimum.
    """

    def __init__(
        self, queue: DataFrame, cells: DataFrame, weights: Weights, settings: Settings
    ):
        if weights.empty_seat < 0:
            raise InvalidInput(
                "a budget cannot be shared when all grades are below -1: empty seats would score"
            )
        self._settings = settings
        self._cells = extend(
            filter_plannable_cells(cells),
            min_score=weights.score(
                "enrolled", "0", "min_classes * class_size - enrolled"
            ),
        )
        self._tranches = materialize(
            build_tranches(queue, cells, weights, settings), "tranches"
        )
        self._steps = extend(
            self._tranches.selectExpr(*TRANCHE_KEYS, "inline(steps)"),
            score=f"CAST(gain AS {SCORE_TYPE})",
        )

        required = self._cells.selectExpr(
            "false AS optional",
            "min_classes AS classes",
            "min_cost AS cost",
            "min_score AS score",
        )
        combined = union_by_name(
            required, self._steps.selectExpr("true AS optional", *OPTION_COLUMNS)
        )
        totals = aggregate(
            combined, ["optional"], rows="count(*)", **sum_measures(*OPTION_COLUMNS)
        )
        totals_by_optional = {row.optional: row for row in totals.collect()}
        self._step_count = (
            totals_by_optional[True].rows if True in totals_by_optional else 0
        )
        self.minimum = PlanTotals.of(totals_by_optional.get(False))
        self.full = self.minimum + PlanTotals.of(totals_by_optional.get(True))

    def budget_at(self, percent: int) -> int:
        """Return the minimum cost plus ``percent`` percent of the additional cost of full funding."""
        return self.minimum.cost + percent * (self.full.cost - self.minimum.cost) // 100

    def ordered_steps(self) -> DataFrame:
        """Return all steps with their ``priority``, cumulative cost (``spent``) and cumulative score (``scored``)."""
        totals = {"priority": "1", "spent": "cost", "scored": "score"}
        return with_running_totals(
            self._steps,
            [],
            FUNDING_ORDER,
            totals,
            SizeEstimate(self._step_count, self._step_count),
        )

    def priorities(self) -> DataFrame:
        """Rank the steps with nonzero cost, adding the cumulative ``budget`` and the optimal score at that budget."""
        free_step_count = self._steps.filter("cost = 0").count()
        paid_steps = self.ordered_steps().filter(f"priority > {free_step_count}")
        return paid_steps.selectExpr(
            f"priority - {free_step_count} AS priority",
            *CELL_KEY,
            *OPTION_COLUMNS,
            f"{self.minimum.cost}L + spent AS budget",
            f"CAST({self.minimum.score} + scored AS {SCORE_TYPE}) AS total_score",
        )

    def cutoffs(self, budgets: Sequence[int]) -> list[GreedyCutoff]:
        """Find the greedy cutoff for each budget in a single pass over the steps."""
        if min(budgets) < self.minimum.cost:
            raise ValueError(
                f"a budget below {self.minimum.cost} cannot seat the enrolled students"
            )
        binding_budgets = {budget for budget in budgets if budget < self.full.cost}
        cutoff_by_budget = {
            budget: GreedyCutoff(budget, self.full.cost, self.full.score)
            for budget in set(budgets) - binding_budgets
        }
        if binding_budgets:
            available_amounts = [
                budget - self.minimum.cost for budget in binding_budgets
            ]
            is_cutoff = " OR ".join(
                f"{amount}L BETWEEN spent - cost AND spent - 1"
                for amount in available_amounts
            )
            for step in self.ordered_steps().filter(is_cutoff).collect():
                cost = self.minimum.cost + int(step.spent) - step.cost
                score = self.minimum.score + int(step.scored) - step.gain
                cutoff_by_budget.update(
                    {
                        b: GreedyCutoff(b, cost, score, step)
                        for b in binding_budgets
                        if cost <= b < cost + step.cost
                    }
                )
        return [cutoff_by_budget[budget] for budget in budgets]

    def shadow_price(self, budget: int) -> tuple[int, PlanTotals]:
        """Return the lowest integer shadow price at which demand fits ``budget``, and the plan totals at that price."""
        price = ceil(self.cutoffs([budget])[0].price)
        funded_steps = self._steps.filter(
            f"cost = 0 OR score > CAST(cost AS {SCORE_TYPE}) * {price}"
        )
        return price, self.minimum + PlanTotals.of(
            aggregate(funded_steps, [], **sum_measures(*OPTION_COLUMNS)).first()
        )

    def best_scores(self, budgets: Sequence[int], tolerance: float = 0.0) -> list[int]:
        """Return an achievable score for each budget, within the relative ``tolerance`` of the optimum."""
        cutoffs = self.cutoffs(budgets)
        pending = {
            cutoff.budget: cutoff
            for cutoff in cutoffs
            if not cutoff.is_within(tolerance)
        }
        gains = self._exchanges(pending.values()).gains if pending else {}
        return [cutoff.score + gains.get(cutoff.budget, 0) for cutoff in cutoffs]

    def select(self, budget: int, tolerance: float = 0.0) -> Selection:
        """Return the optimal plan within ``budget``, or one provably within the relative ``tolerance`` of it.

        Ties go to the cheapest plan, then to the one that admits more in the earliest cell.
        """
        (cutoff,) = self.cutoffs([budget])
        is_funded = (
            f"struct({', '.join(FUNDING_ORDER)}) < {cutoff.position}"
            if cutoff.step
            else "true"
        )
        allocations = self._steps.selectExpr(
            *CELL_KEY,
            "admitted AS wanted",
            *(
                f"IF({is_funded}, {name}, 0) AS {name}"
                for name in ("admitted", "score")
            ),
        )
        if cutoff.is_within(tolerance):
            return Selection(
                self._choices(allocations), budget, cutoff.score, cutoff.upper_bound
            )

        gains, moves = self._exchanges([cutoff])
        if moves is not None:
            allocations = union_by_name(
                allocations,
                moves.selectExpr(
                    *CELL_KEY, "extra_admitted AS admitted", "extra_gain AS score"
                ),
            )
        score = cutoff.score + gains[budget]
        return Selection(self._choices(allocations), budget, score, score)

    def _choices(self, allocations: DataFrame) -> DataFrame:
        cell_totals = aggregate(
            allocations, CELL_KEY, **sum_measures("wanted", "admitted", "score")
        )
        choices = extend(
            self._cells.join(cell_totals, CELL_KEY, "left"),
            wanted="coalesce(wanted, 0)",
            admitted="coalesce(admitted, 0)",
            score=f"CAST(min_score + coalesce(score, 0) AS {SCORE_TYPE})",
        )
        return with_classes_and_cost(choices, self._settings).selectExpr(
            *CELL_KEY, *CELL_ATTRIBUTES, *OPTION_COLUMNS, "wanted"
        )

    def _exchanges(self, cutoffs: Iterable[GreedyCutoff]) -> ExchangeResult:
        plans = (
            GreedyPlan(
                cutoff.budget,
                cutoff.budget - cutoff.cost,
                cutoff.price,
                cutoff.position,
            )
            for cutoff in cutoffs
        )
        return find_best_exchanges(
            self._tranches, plans, self._settings, self._step_count
        )
