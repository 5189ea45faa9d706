"""Reporting queries on the plan and its applicants, for managers and outreach staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwright.operators import outreach, reports, rosters
from seatwright.plans.network import Network
from seatwright.plans.plan import Plan
from seatwright.sources.tables import Tables


def waiting_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the applicants who were not admitted within each school and grade, with the reason for each."""
    network = Network.open(spark, data_dir)
    choices_df = Plan(network).stored_choices
    return reports.build_waiting_list(network.queue, choices_df)


def regional_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the plan's admissions, occupancy and cost by region and grade, with subtotals."""
    network = Network.open(spark, data_dir)
    return reports.compute_regional_totals(
        Plan(network).choices, network.tables["escola"], network.settings.class_size
    )


def teacher_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between planned and current class and teacher counts per school."""
    network = Network.open(spark, data_dir)
    plan = Plan(network)
    return plan.if_feasible(
        reports.compute_staffing_changes(
            plan.choices, network.tables["turma"], network.settings
        )
    )


def enrolment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the seats and classes that the planned intake requires over the following three years."""
    network = Network.open(spark, data_dir)
    return reports.project_enrolment(
        Plan(network).choices, network.tables["serie"], network.settings
    )


def origin_school_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten origin schools in each region by applicant count."""
    network = Network.open(spark, data_dir)
    return outreach.get_top_origin_schools(
        network.applicants,
        network.tables["formulario_inscricao"],
        network.tables["escola"],
    )


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applicant counts per region and month, per region, and overall."""
    tables = Tables.in_folder(spark, data_dir)
    return outreach.estimate_distinct_applicants(
        tables["formulario_inscricao"], tables["escola"]
    )


def approx_waiting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate applicant waiting times per region and grade, as of the start of the planning year."""
    network = Network.open(spark, data_dir)
    applicants_df = rosters.filter_accepted(network.screen_applicants())
    return outreach.estimate_waiting_days(
        applicants_df, network.tables["escola"], network.settings.year
    )
