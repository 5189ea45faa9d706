"""Queries for feasibility, costs, and allocation under a budget constraint.

The *tight* budget covers all continuing students plus half of the additional cost of full funding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from seatwright.functions.scoring import SCORE_TYPE
from seatwright.operators.frames import extend, create_summary_df
from seatwright.operators.options import OPTION_COLUMNS
from seatwright.plans import scenarios
from seatwright.plans.network import Network
from seatwright.plans.plan import Plan
from seatwright.sources.schemas import CELL_KEY

TIGHT_BUDGET_PERCENT = 50


def feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all continuing students can be seated, and report each infeasible school and grade."""
    return Plan(Network.open(spark, data_dir)).feasibility()


def admission_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class count, cost and score for each possible number of admissions per school and grade."""
    return (
        Network.open(spark, data_dir)
        .admission_options()
        .selectExpr(*CELL_KEY, *OPTION_COLUMNS)
    )


def select_unconstrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best option per school and grade with no budget constraint, and report its extra cost."""
    best_options_df = Network.open(spark, data_dir).best_options()
    enriched_df = extend(
        best_options_df, refused="applicants - admitted", extra_cost="cost - min_cost"
    )
    return enriched_df.selectExpr(
        *CELL_KEY, "admitted", "refused", "classes", "cost", "extra_cost", "score"
    )


def _select_with_tight_budget(
    spark: SparkSession, data_dir: str, tolerance: float, bound_name: str
) -> DataFrame:
    funding = Network.open(spark, data_dir).funding
    selection = funding.select(funding.budget_at(TIGHT_BUDGET_PERCENT), tolerance)
    bound_expr = f"CAST({selection.upper_bound} AS {SCORE_TYPE}) AS {bound_name}"
    return selection.choices.selectExpr(
        *CELL_KEY, *OPTION_COLUMNS, f"{selection.budget}L AS budget", bound_expr
    )


def select_under_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the tight budget across all schools and grades, solving exactly for the maximum total score."""
    return _select_with_tight_budget(spark, data_dir, 0.0, "total_score")


def select_near_optimal(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Allocate the tight budget with a guaranteed relative optimality gap of at most ``tolerance``."""
    return _select_with_tight_budget(spark, data_dir, tolerance, "upper_bound")


def budget_shadow_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shadow price of the tight budget and the resulting upper bound on the score."""
    funding = Network.open(spark, data_dir).funding
    budget = funding.budget_at(TIGHT_BUDGET_PERCENT)
    price, totals = funding.shadow_price(budget)
    upper_bound = totals.score + price * (budget - totals.cost)
    return create_summary_df(
        spark,
        [
            (
                budget,
                price,
                totals.admitted,
                totals.classes,
                totals.cost,
                Decimal(totals.score),
                Decimal(upper_bound),
            )
        ],
        f"""budget BIGINT, price BIGINT, admitted BIGINT, classes BIGINT, cost BIGINT,
            score {SCORE_TYPE}, upper_bound {SCORE_TYPE}""",
    )


def budget_frontier(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Compute the best objective value at each budget level, in 10% steps from minimum to full funding."""
    return scenarios.compare_budgets(
        Network.open(spark, data_dir), range(0, 101, 10), tolerance
    )


def funding_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank funding increments (a new class with its first applicants, or one more seat) by score per unit cost.

    Funding all rows up to and including a given row yields the optimal ``total_score`` for that row's ``budget``.
    Zero-cost seats are omitted from the rows but included in every total.
    """
    return Network.open(spark, data_dir).funding.priorities()


def class_size_sweep(
    spark: SparkSession, data_dir: str, class_sizes: tuple[int, ...] = (12, 16, 20, 24)
) -> DataFrame:
    """Compare feasibility, admissions and cost across class sizes."""
    return scenarios.compare_class_sizes(Network.open(spark, data_dir), class_sizes)
