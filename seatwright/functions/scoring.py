"""SQL expressions for a plan's objective value and cost.

The objective is the sum of sign-up weight times grade weight over all seated students, minus a 0.01
penalty per empty seat. The *score* is the objective scaled to an integer, so that plan comparisons
are exact and the result does not depend on Spark's summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from seatwright.settings import Settings

SCORE_TYPE = "DECIMAL(38, 0)"

# Objective constants: grade weights are at most 1/5, and the penalty per empty seat is 1/100.
GRADE_DIVISOR = 5
VACANCY_DIVISOR = 100


def ceil_div(dividend: str, divisor: str | int) -> str:
    """Return SQL for ceiling division of non-negative integers."""
    return f"(({dividend}) DIV {divisor} + IF(({dividend}) % {divisor} > 0, 1, 0))"


def plan_cost(settings: Settings, num_students: str, num_classes: str) -> str:
    return f"(({num_students}) * {settings.student_cost}L + ({num_classes}) * {settings.class_cost}L)"


@dataclass(frozen=True)
class Weights:
    """Network-wide normalization constants for student weights."""

    applicants: int
    """Row count of the applicant roster, at least 1. Sign-up weight is the sign-up rank divided by this."""

    grade_ceiling: int
    """The highest grade in demand plus one. Grade weight is proportional to this value minus the grade."""

    @classmethod
    def of(cls, applicants: int | None, highest_grade: int | None) -> Weights:
        return cls(applicants or 1, 1 if highest_grade is None else highest_grade + 1)

    @property
    def empty_seat(self) -> int:
        """The score penalty for one empty seat."""
        return self.grade_ceiling * self.applicants

    @property
    def per_rank(self) -> str:
        """SQL for the score per unit of sign-up rank in the row's grade."""
        return (
            f"({VACANCY_DIVISOR // GRADE_DIVISOR} * ({self.grade_ceiling}L - serie_id))"
        )

    @property
    def grade_weight(self) -> str:
        return f"try_divide({self.grade_ceiling}L - serie_id, {GRADE_DIVISOR * self.grade_ceiling}D)"

    def score(self, enrolled: str, rank_total: str, empty_seats: str) -> str:
        """Return SQL for a cell's score. Enrolled students have weight 1, the same as an applicant of maximum rank."""
        rank_sum = (
            f"(CAST({enrolled} AS {SCORE_TYPE}) * {self.applicants} + {rank_total})"
        )
        vacancy_penalty = f"CAST({empty_seats} AS {SCORE_TYPE}) * {self.empty_seat}"
        return f"CAST({rank_sum} * {self.per_rank} - {vacancy_penalty} AS {SCORE_TYPE})"

    def objective(self, score: int) -> float:
        return (
            score / (VACANCY_DIVISOR * self.empty_seat)
            if self.empty_seat
            else float("nan")
        )
