"""Choose how many applicants each cell admits within a budget, and build the result tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from seatwright.functions.scoring import SCORE_TYPE
from seatwright.operators import classes, rosters, seating
from seatwright.operators.frames import (
    aggregate,
    extend,
    create_summary_df,
    sum_measures,
)
from seatwright.operators.options import filter_plannable_cells
from seatwright.plans.network import Network
from seatwright.plans.stage import stage
from seatwright.session import run_concurrently
from seatwright.sources.schemas import BLOCK_KEY, CELL_KEY, CONTACT_COLUMNS
from seatwright.sources.scratch import materialize, materialize_by_id

REPORT_SCHEMA = f"budget LONG, score {SCORE_TYPE}, upper_bound {SCORE_TYPE}, objective DOUBLE, proven_optimal BOOLEAN"
CLASS_COLUMNS = [
    "turma_id",
    "nome",
    *CELL_KEY,
    "qtd_alunos",
    *classes.STAFFING_COLUMNS,
    "aprova",
]
SEAT_COLUMNS = ["id", "cpf", "nome", *CONTACT_COLUMNS, "turma_id"]
_CLASS_ATTRIBUTES = ["candidates", "salas", "ids_before", "runs"]


class Plan:
    """The optimal plan for a network within ``budget``, which defaults to the ``limite_custo`` setting.

    With a relative ``tolerance``, any plan proven to be within that gap of the optimum is accepted. If the
    continuing students cannot all be seated, the plan is not ``feasible`` and all its tables are empty.
    """

    def __init__(
        self, network: Network, budget: int | None = None, tolerance: float = 0.0
    ):
        self.network = network
        self.budget = network.settings.budget if budget is None else budget
        self._tolerance = tolerance

    @property
    def feasible(self) -> bool:
        return not self.obstacles

    @property
    def obstacles(self) -> list[str]:
        """Human-readable reasons why the plan is infeasible. See :meth:`feasibility` for the affected cells."""
        summary = self.network.summary
        reasons = []
        if summary.blocked_cells:
            reasons.append(
                f"{summary.blocked_cells} schools and grades cannot seat their continuing students"
            )
        if summary.min_cost > self.budget:
            reasons.append(
                f"the continuing students cost {summary.min_cost}, but the budget is {self.budget}"
            )
        return reasons

    def feasibility(self) -> DataFrame:
        """Return each cell's status, with plan-level budget and feasibility flags."""
        return self.network.cells.selectExpr(
            *CELL_KEY,
            "enrolled",
            "largest_block",
            "min_classes",
            "candidates",
            "status",
            "min_cost",
            f"{self.network.summary.min_cost <= self.budget} AS within_budget",
            f"{self.feasible} AS plan_feasible",
        )

    def if_feasible(self, df: DataFrame) -> DataFrame:
        return df if self.feasible else df.filter("false")

    @stage
    def _choices_and_gap(self) -> tuple[DataFrame, int]:
        network = self.network
        network.prepare()
        if not self.feasible:
            zero_columns = dict.fromkeys(
                ("admitted", "classes", "cost", "wanted"), "0L"
            )
            return (
                extend(
                    filter_plannable_cells(network.cells).filter("false"),
                    **zero_columns,
                    score=f"CAST(0 AS {SCORE_TYPE})",
                ),
                0,
            )
        if network.summary.max_cost <= self.budget:
            return extend(network.best_options(), wanted="admitted"), 0
        selection = network.funding.select(self.budget, self._tolerance)
        return selection.choices, selection.upper_bound - selection.score

    @property
    def choices(self) -> DataFrame:
        """One row per cell with its selected option. ``wanted`` is the number admitted under an unlimited budget."""
        return self._choices_and_gap[0]

    @property
    def gap(self) -> int:
        """The optimality gap: an upper bound on the score improvement within the budget. 0 means proven optimal."""
        return self._choices_and_gap[1]

    @stage
    def _planned_cells(self) -> DataFrame:
        """Each cell's selected option, class ids and packing: all the cell-level data that the result tables need."""
        choices_df, numbered_cells_df = run_concurrently(
            self.network.spark,
            lambda: self.choices,
            lambda: self.network.numbered_cells,
        )
        return materialize(
            choices_df.join(
                numbered_cells_df.select(*CELL_KEY, *_CLASS_ATTRIBUTES), CELL_KEY
            ),
            "planned-cells",
        )

    @property
    def stored_choices(self) -> DataFrame:
        return self._planned_cells.drop(*_CLASS_ATTRIBUTES)

    @stage
    def score(self) -> int:
        return int(
            aggregate(self.stored_choices, [], **sum_measures("score")).first()[0]
        )

    @property
    def objective(self) -> float:
        return self.network.weights.objective(self.score)

    def report(self) -> DataFrame:
        """Return a single-row summary of the plan's budget, score, upper bound, objective and optimality."""
        return create_summary_df(
            self.network.spark,
            [
                (
                    self.budget,
                    Decimal(self.score),
                    Decimal(self.score + self.gap),
                    self.objective,
                    self.gap == 0,
                )
            ],
            REPORT_SCHEMA,
        )

    def class_opening(self) -> DataFrame:
        """Return every candidate class with an ``opened`` flag. Each cell opens its lowest-id candidates."""
        cells_df = self._planned_cells.select(
            *CELL_KEY, "candidates", "ids_before", "classes"
        )
        return classes.explode_candidate_slots(cells_df).selectExpr(
            "turma_id", *CELL_KEY, "slot", "slot <= classes AS opened"
        )

    @stage
    def _placed_blocks(self) -> DataFrame:
        placed_blocks_df = self.network.placed_blocks().select(
            *BLOCK_KEY, "size", "with_cpf", "salas", "ids_before", "slot"
        )
        return materialize(self.if_feasible(placed_blocks_df), "placed-blocks")

    @stage
    def enrolled_seats(self) -> DataFrame:
        placed_blocks_df = self._placed_blocks
        return seating.seat_enrolled(self.network.enrolled, placed_blocks_df)

    @stage
    def applicant_seats(self) -> DataFrame:
        cells_df = self._planned_cells
        seats_df = seating.seat_applicants(self.network.queue, cells_df)
        return materialize_by_id(
            seats_df, "applicant-seats", self.network.records.form_buckets
        )

    def seat_lists(self) -> list[DataFrame]:
        """Return the seat assignments of enrolled students and of applicants, in that order."""
        return run_concurrently(
            self.network.spark,
            lambda: self.enrolled_seats,
            lambda: self.applicant_seats,
        )

    def head_counts(self) -> DataFrame:
        blocks_df, applicant_seats_df = run_concurrently(
            self.network.spark,
            lambda: self._placed_blocks,
            lambda: self.applicant_seats,
        )
        return seating.head_counts(blocks_df, applicant_seats_df)

    def placed_enrolled(self) -> DataFrame:
        """Build the ``sol_alunos`` table."""
        return rosters.with_details(
            self.enrolled_seats, self.network.records.students
        ).selectExpr(*SEAT_COLUMNS)

    def admitted_applicants(self) -> DataFrame:
        """The table ``sol_priorizacao_formulario``."""
        enriched_df = rosters.with_details(
            self.applicant_seats, self.network.records.forms
        )
        return enriched_df.selectExpr(*SEAT_COLUMNS, "CAST(NULL AS INT) AS status_id")

    def opened_classes(self) -> DataFrame:
        """Build the ``sol_turmas`` table. Plans never open empty classes, so the seat assignments cover all of them."""
        classes_df = self.network.with_name_stem(
            self.head_counts(), "turma_id", counted_by=self.applicant_seats
        )
        return classes.with_class_attributes(
            classes_df, self.network.settings
        ).selectExpr(*CLASS_COLUMNS)
