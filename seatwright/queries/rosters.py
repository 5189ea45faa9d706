"""Queries for the enrolled and applicant rosters and their intermediate transformations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seatwright.operators import rosters
from seatwright.operators.frames import aggregate, extend, union_by_name
from seatwright.plans.network import Network
from seatwright.queries.outputs import get_output_store
from seatwright.session import run_concurrently
from seatwright.sources.schemas import APPLICANT, CELL_KEY, ENROLLED
from seatwright.sources.tables import Tables


def enrolled_roster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return continuing students with their target grade, and quarantine records missing only a school."""
    network = Network.open(spark, data_dir)
    quarantine_df = rosters.get_quarantined_records(network.screened_enrolled, ENROLLED)
    get_output_store(spark, output, "enrolled-roster").publish(
        {"enrolled_quarantine": quarantine_df}
    )
    return network.enrolled_roster()


def applicant_roster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return applicants with their sign-up weights, and quarantine records missing only a school or a timestamp."""
    network = Network.open(spark, data_dir)
    quarantine_df = rosters.get_quarantined_records(
        network.screened_applicants, APPLICANT
    )
    store = get_output_store(spark, output, "applicant-roster")
    publish_quarantine = partial(store.publish, {"applicant_quarantine": quarantine_df})
    return run_concurrently(spark, network.applicant_roster, publish_quarantine)[0]


def enrolled_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exclusion reason for each enrolment record that is not on the roster."""
    network = Network.open(spark, data_dir)
    students_df = network.tables["aluno"]
    not_continuing_df = students_df.filter("NOT continua <=> 1").selectExpr(
        "id", "'not_continuing' AS reason"
    )
    return union_by_name(
        rosters.explain_exclusions(
            rosters.filter_continuing(students_df), network.screen_enrolled()
        ),
        not_continuing_df,
    )


def applicant_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exclusion reason for each form that is not on the roster."""
    network = Network.open(spark, data_dir)
    return rosters.explain_exclusions(
        network.tables["formulario_inscricao"], network.screen_applicants()
    )


def published_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the roster views with mid-year settings, then with the stored settings, and return counts by grade."""
    baseline = Network.open(spark, data_dir)
    mid_year = Network(
        baseline.tables, baseline.settings.replace(otimiza_dentro_do_ano=1)
    )
    run_concurrently(
        spark,
        baseline.enrolled_roster,
        baseline.applicant_roster,
        mid_year.enrolled_roster,
        mid_year.applicant_roster,
    )
    count_dfs = []
    for run_number, network in enumerate((mid_year, baseline), start=1):
        for view_name in network.publish_roster_views():
            roster_df = spark.table(view_name)
            counts_df = aggregate(
                roster_df,
                ["serie_id"],
                students="count(*)",
                schools="count(DISTINCT escola_id)",
            )
            count_dfs.append(
                counts_df.selectExpr(
                    f"{run_number} AS run", f"'{view_name}' AS view_name", "*"
                )
            )
    return union_by_name(*count_dfs)


def student_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both rosters, including the sign-up and grade weights that determine each student's score."""
    network = Network.open(spark, data_dir)
    grade_weight_expr = network.roster_weights().grade_weight
    pool_df = rosters.union_rosters(
        extend(network.enrolled, peso_inscricao="1D"), network.ranked_applicants
    )
    return pool_df.selectExpr(
        "cod",
        "kind",
        "id",
        *CELL_KEY,
        "cluster",
        "data_inscricao",
        "peso_inscricao",
        f"{grade_weight_expr} AS peso_serie",
    )


def continuing_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolment records of students flagged as continuing."""
    return rosters.filter_continuing(Tables.in_folder(spark, data_dir)["aluno"])


def dedup_enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate continuing students by CPF, returning the retained record and the original record count."""
    students_df = Tables.in_folder(spark, data_dir)["aluno"]
    return rosters.deduplicate_by_cpf(
        rosters.filter_continuing(students_df).selectExpr(
            "id", "cpf", "turma_id", "reprova"
        )
    )


def dedup_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate forms by CPF, returning the retained form and the original form count."""
    forms_df = Tables.in_folder(spark, data_dir)["formulario_inscricao"]
    return rosters.deduplicate_by_cpf(
        forms_df.selectExpr("id", "cpf", *CELL_KEY, "ano_referencia")
    )


def promote_enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and target grade of each enrolment record."""
    network = Network.open(spark, data_dir)
    promoted_df = rosters.promote_enrolled(
        network.tables["aluno"], network.tables["turma"], network.settings
    )
    return promoted_df.selectExpr(
        "id", "turma_id", "escola_id", "current_grade", "serie_id"
    )


def promote_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared and target grade of each form."""
    network = Network.open(spark, data_dir)
    promoted_df = rosters.promote_applicants(
        network.tables["formulario_inscricao"], network.settings
    )
    return promoted_df.selectExpr(
        "id", "escola_id", "ano_referencia", "current_grade", "serie_id"
    )


def active_grade_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolled students and applicants per target grade, and flag whether that grade is offered to them."""
    network = Network.open(spark, data_dir)
    screened_df = rosters.union_rosters(
        network.screen_enrolled(), network.screen_applicants()
    ).filter("serie_id IS NOT NULL")
    offered_expr = "bool_and(NOT reason <=> 'grade_not_offered')"
    return aggregate(
        screened_df, ["kind", "serie_id"], offered=offered_expr, people="count(*)"
    )


def signup_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and weight all rostered applicants by sign-up time across the whole network."""
    ranked_df = Network.open(spark, data_dir).ranked_applicants
    return ranked_df.selectExpr("id", "data_inscricao", "signup_rank", "peso_inscricao")
