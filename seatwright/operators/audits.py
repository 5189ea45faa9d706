"""Validate a seat list, whether computed or manually edited, against the planning rules.

A *seat* is a distinct (``kind``, ``id``, ``turma_id``). Each check returns both passing and failing rows, with
an ``ok`` flag or a verdict, so that results can be counted as well as filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwright.functions.scoring import (
    GRADE_DIVISOR,
    SCORE_TYPE,
    VACANCY_DIVISOR,
    Weights,
)
from seatwright.functions.signup_time import epoch_second
from seatwright.operators.frames import aggregate, extend, union_by_name, sum_measures
from seatwright.operators.joins import lookup
from seatwright.operators.sequences import SizeEstimate, with_running_totals
from seatwright.settings import Settings
from seatwright.sources.schemas import APPLICANT, BLOCK_KEY, CELL_KEY, ENROLLED

ELIGIBLE_PREDICATE = "verdict IN ('ok', 'closed_class')"
"""Matches seats of roster students assigned to a class in their own cell, whether open or closed."""


def get_usable_seats(seat_list: DataFrame, kind: str) -> DataFrame:
    """Return the rows with non-null ``id`` and ``turma_id``, tagged with ``kind``. Duplicates are kept."""
    return seat_list.filter("id IS NOT NULL AND turma_id IS NOT NULL").selectExpr(
        f"'{kind}' AS kind", "id", "turma_id"
    )


def class_capacity_sql(class_size: int) -> str:
    return f"IF(aberta = 1, {class_size}L, 0L)"


def validate_seats(
    seats: DataFrame, students: DataFrame, classes: DataFrame, raw_seats: DataFrame
) -> DataFrame:
    """Join each seat to its student and add a ``verdict`` on whether the assignment is valid.

    Skewed keys are detected on ``raw_seats``, the seats before deduplication, to avoid a shuffle.
    """
    class_lookup = classes.selectExpr(
        "turma_id",
        "escola_id AS class_school",
        "serie_id AS class_grade",
        "aberta <=> 1 AS is_open",
    )
    student_seats = lookup(
        seats, students, ["kind", "id"], spread_by="turma_id", counted_by=raw_seats
    )
    return extend(
        lookup(student_seats, class_lookup, ["turma_id"], counted_by=raw_seats),
        verdict="""CASE WHEN escola_id IS NULL THEN 'not_on_roster'
                        WHEN is_open IS NULL THEN 'unknown_class'
                        WHEN NOT (class_school <=> escola_id AND class_grade <=> serie_id) THEN 'wrong_cell'
                        WHEN NOT is_open THEN 'closed_class'
                        ELSE 'ok' END""",
    )


def _check_seat_counts(
    roster: DataFrame, seats: DataFrame, condition: str
) -> DataFrame:
    seat_counts = roster.join(seats.groupBy("id").count(), "id", "left")
    return seat_counts.selectExpr(
        "id",
        *CELL_KEY,
        "coalesce(count, 0) AS seats",
        f"coalesce(count, 0) {condition} AS ok",
    )


def enrolled_placed(enrolled: DataFrame, seats: DataFrame) -> DataFrame:
    """Check that every continuing student has exactly one seat."""
    return _check_seat_counts(enrolled, seats.filter(f"kind = '{ENROLLED}'"), "= 1")


def applicant_once(applicants: DataFrame, seats: DataFrame) -> DataFrame:
    """Check that no applicant has more than one seat."""
    return _check_seat_counts(applicants, seats.filter(f"kind = '{APPLICANT}'"), "<= 1")


def check_cohorts_intact(enrolled: DataFrame, seats: DataFrame) -> DataFrame:
    """Check that all members of each block have a seat and are in the same class."""
    members = enrolled.selectExpr("id", *BLOCK_KEY)
    member_seats = lookup(
        seats.filter(f"kind = '{ENROLLED}'"),
        members,
        ["id"],
        "inner",
        spread_by="turma_id",
    )
    # Deduplicate students separately: two distinct counts in one aggregate would expand every row threefold.
    seated = (
        member_seats.select("id", *BLOCK_KEY)
        .distinct()
        .selectExpr(*BLOCK_KEY, "1 AS seated")
    )
    blocks = aggregate(
        union_by_name(
            members.selectExpr(*BLOCK_KEY, "1 AS member"),
            seated,
            member_seats.select(*BLOCK_KEY, "turma_id"),
        ),
        BLOCK_KEY,
        size="count(member)",
        unseated="count(member) - count(seated)",
        classes="count(DISTINCT turma_id)",
    )
    return extend(blocks, ok="unseated = 0 AND classes = 1")


def check_class_capacity(
    seats: DataFrame, classes: DataFrame, class_size: int
) -> DataFrame:
    """Check that no class exceeds its capacity. Closed and unknown classes have a capacity of 0."""
    occupancy = aggregate(
        union_by_name(
            seats,
            classes.selectExpr(
                "turma_id", f"{class_capacity_sql(class_size)} AS capacity"
            ),
        ),
        ["turma_id"],
        enrolled=f"count_if(kind = '{ENROLLED}')",
        applicants=f"count_if(kind = '{APPLICANT}')",
        **sum_measures("capacity"),
    )
    return extend(
        occupancy,
        excess="greatest(enrolled + applicants - capacity, 0)",
        ok="enrolled + applicants <= capacity",
    )


def check_budget(seats: DataFrame, classes: DataFrame, settings: Settings) -> DataFrame:
    """Check that the total cost of all seats, valid or not, and all open classes is within budget."""
    cost_items = union_by_name(
        seats.selectExpr("true AS is_seat"),
        classes.filter("aberta = 1").selectExpr("false AS is_seat"),
    )
    return aggregate(
        cost_items, [], seats="count_if(is_seat)", open_classes="count_if(NOT is_seat)"
    ).selectExpr(
        "*",
        f"seats * {settings.student_cost}L AS custo_alunos",
        f"open_classes * {settings.class_cost}L AS custo_professores",
        "custo_alunos + custo_professores AS custo_total",
        f"{settings.budget}L - custo_total AS headroom",
        "headroom >= 0 AS ok",
    )


def compute_vacancies(
    validated_seats: DataFrame, classes: DataFrame, class_size: int
) -> DataFrame:
    """Return each class's empty seat count (negative if over capacity) and the resulting objective penalty."""
    occupancy = validated_seats.filter(ELIGIBLE_PREDICATE).groupBy("turma_id").count()
    return classes.join(occupancy, "turma_id", "left").selectExpr(
        "turma_id",
        *CELL_KEY,
        "coalesce(count, 0) AS seats",
        f"{class_capacity_sql(class_size)} - seats AS empty_seats",
        f"empty_seats * {1 / VACANCY_DIVISOR}D AS penalty",
    )


def objective(
    validated_seats: DataFrame, classes: DataFrame, weights: Weights, class_size: int
) -> DataFrame:
    """Compute the planner's objective, summing exactly and dividing once to limit rounding error.

    Applicant seats must have a ``signup_rank``.
    """
    rank_sql = f"IF(kind = '{ENROLLED}', {weights.applicants}L, signup_rank)"
    score_sql = (
        f"CAST({rank_sql} AS {SCORE_TYPE}) * ({weights.grade_ceiling}L - serie_id)"
    )
    terms = union_by_name(
        validated_seats.filter(ELIGIBLE_PREDICATE).selectExpr(
            "1L AS seats", f"{score_sql} AS worth"
        ),
        classes.selectExpr(f"{class_capacity_sql(class_size)} AS capacity"),
    )
    return aggregate(
        terms, [], **sum_measures("seats", "worth", "capacity")
    ).selectExpr(
        "seats",
        f"try_divide(DOUBLE(worth), {GRADE_DIVISOR * weights.grade_ceiling * weights.applicants}D) AS reward",
        "capacity - seats AS empty_seats",
        f"reward - empty_seats * {1 / VACANCY_DIVISOR}D AS objective",
    )


def count_queue_inversions(
    applicants: DataFrame, size_estimate: SizeEstimate | None = None
) -> DataFrame:
    """Count, for each unseated applicant, the ``seated`` applicants in the same cell who signed up later.

    Only applicants with at least one such inversion are returned.
    """
    # Sort by sign-up time descending, with unseated applicants first on ties so that a tie is never an inversion.
    latest_first = [f"-{epoch_second('data_inscricao')}", "seated", "id"]
    inversions = with_running_totals(
        applicants,
        CELL_KEY,
        latest_first,
        {"overtaken_by": "INT(seated)"},
        size_estimate,
        stored=False,
    )
    return inversions.filter("NOT seated AND overtaken_by > 0").selectExpr(
        "id", *CELL_KEY, "data_inscricao", "overtaken_by"
    )
