"""Queries that audit, score and repair the manually edited draft plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwright.operators import audits, rosters
from seatwright.operators.frames import create_summary_df
from seatwright.plans.draft import Draft
from seatwright.plans.network import Network
from seatwright.plans.plan import Plan
from seatwright.plans.repair import CHANGE_SCHEMA, repair_draft
from seatwright.queries.outputs import get_output_store
from seatwright.sources.schemas import APPLICANT, ENROLLED


def _load_draft(spark: SparkSession, data_dir: str) -> Draft:
    return Draft(Network.open(spark, data_dir))


def audit_seat_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each seat assigns a rostered student to an open class in their own school and grade."""
    return (
        _load_draft(spark, data_dir)
        .judged_seats()
        .selectExpr("kind", "id", "turma_id", "verdict")
    )


def audit_enrolled_placed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every continuing student has exactly one seat."""
    draft = _load_draft(spark, data_dir)
    return audits.enrolled_placed(
        rosters.filter_accepted(draft.network.screen_enrolled()), draft.seats(ENROLLED)
    )


def audit_applicant_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no applicant has more than one seat."""
    draft = _load_draft(spark, data_dir)
    return audits.applicant_once(
        rosters.filter_accepted(draft.network.screen_applicants()),
        draft.seats(APPLICANT),
    )


def audit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all members of each cohort of former classmates are assigned to the same class."""
    draft = _load_draft(spark, data_dir)
    return audits.check_cohorts_intact(draft.network.enrolled, draft.seats(ENROLLED))


def audit_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that open classes are within capacity and closed classes are empty."""
    draft = _load_draft(spark, data_dir)
    return audits.check_class_capacity(
        draft.seats(), draft.classes, draft.network.settings.class_size
    )


def audit_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the draft's cost and check it against the budget."""
    draft = _load_draft(spark, data_dir)
    return audits.check_budget(draft.seats(), draft.classes, draft.network.settings)


def audit_queue_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants the draft skips in favour of applicants who signed up later."""
    return _load_draft(spark, data_dir).overtaken_applicants()


def draft_audit_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the draft against all six rules, publish the violations, and report whether it passes."""
    return _load_draft(spark, data_dir).audit(get_output_store(spark, output, "audit"))


def plan_audit_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the computed plan against the same six rules as a draft, as an independent check of the planner."""
    return Draft.of_plan(Plan(Network.open(spark, data_dir))).audit(
        get_output_store(spark, output, "plan-audit")
    )


def vacancy_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each draft class's vacancies and the resulting objective penalty."""
    draft = _load_draft(spark, data_dir)
    return audits.compute_vacancies(
        draft.judged_seats(), draft.classes, draft.network.settings.class_size
    )


def objective_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the draft with the planner's objective function, for comparison with the computed plan."""
    return _load_draft(spark, data_dir).objective()


def draft_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students who gain or lose a seat if the computed plan replaces the draft."""
    draft = _load_draft(spark, data_dir)
    return draft.changes_under(Plan(draft.network))


def draft_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill the draft's vacancies from the applicant queue, without reassigning students or opening classes."""
    return _load_draft(spark, data_dir).backfill(
        get_output_store(spark, output, "backfill")
    )


def draft_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair the draft to satisfy all rules, publish the repaired tables, and return each student's outcome."""
    repaired = repair_draft(Network.open(spark, data_dir))
    if repaired is None:
        return create_summary_df(spark, [], CHANGE_SCHEMA)
    get_output_store(spark, output, "repair").publish(repaired.tables())
    return repaired.changes()
