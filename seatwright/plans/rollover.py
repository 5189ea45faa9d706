"""Roll a plan over into the seven input tables of the next planning cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwright.errors import InvalidInput
from seatwright.functions.identity import clean_cpf
from seatwright.operators import rosters
from seatwright.operators.frames import extend, union_by_name
from seatwright.operators.joins import lookup
from seatwright.operators.sequences import with_running_totals
from seatwright.plans.plan import Plan
from seatwright.sources.releases import Release, ReleaseStore
from seatwright.sources.schemas import APPLICANT, CELL_KEY, PLANNING_TABLES, SCHEMAS
from seatwright.sources.scratch import materialize, materialize_by_id
from seatwright.sources.tables import Tables

ORIGINS_TABLE = "origins"
"""Lineage table that maps the ``id`` of each new enrolment record to the source student's ``cod``."""

CARRYOVER_SCHEMA = "table_name STRING, cod STRING, id BIGINT, cpf STRING, turma_id BIGINT, escola_id BIGINT, serie_id BIGINT"


def roll_over(plan: Plan, store: ReleaseStore) -> Release:
    """Publish next year's inputs from a feasible plan. The release's ``path`` is an input directory for the planner.

    Opened classes become existing classes, seated students become enrolment records, and waitlisted applicants' forms
    carry over. Only the plan's own inputs are read, so reruns do not create duplicate enrolments.
    """
    tables = plan.network.tables
    year = plan.network.settings.year
    records = plan.network.records
    forms_df = tables["formulario_inscricao"]
    if records.form_buckets > 1:
        forms_df = materialize_by_id(forms_df, "whole-forms", records.form_buckets)
    enrolled_df, admitted_df = plan.seat_lists()
    students_df = rosters.union_rosters(
        rosters.with_details(extend(enrolled_df, new_id="id"), records.students),
        rosters.with_details(
            _with_new_ids(
                admitted_df, tables["aluno"], plan.network.summary.applicants
            ),
            forms_df,
        ),
    )
    students_df = materialize(
        extend(students_df, id="new_id", reprova="0", continua="1"),
        "next-students",
        compact=True,
    )

    seated_cpfs_df = students_df.select(clean_cpf().alias("number")).dropna().distinct()
    waitlist_df = forms_df.join(admitted_df, "id", "left_anti").withColumn(
        "number", clean_cpf()
    )
    form_cpfs_df = forms_df.select(clean_cpf().alias("number"))
    waitlist_df = lookup(
        waitlist_df,
        materialize(seated_cpfs_df, "seated-numbers"),
        ["number"],
        "left_anti",
        counted_by=form_cpfs_df,
    )
    next_year_tables = tables.replace(
        aluno=students_df,
        formulario_inscricao=waitlist_df,
        turma=plan.head_counts(),
        parametro=extend(
            tables["parametro"],
            valor=f"IF(chave = 'ano_planejamento', '{year + 1}', valor)",
        ),
    )
    input_dfs = {
        f"{name}.parquet": next_year_tables[name].select(SCHEMAS[name].names)
        for name in PLANNING_TABLES
    }
    return store.publish({**input_dfs, ORIGINS_TABLE: students_df.select("id", "cod")})


def get_carryover_rows(release: Release) -> DataFrame:
    """Return every student, form and class in a rollover release, with the code of its source row."""
    tables = Tables.in_folder(release.spark, release.path)
    students_df = (
        tables["aluno"]
        .join(release.read(ORIGINS_TABLE), "id")
        .join(tables["turma"], "turma_id", "left")
    )
    return union_by_name(
        students_df.selectExpr(
            "'aluno' AS table_name", "cod", "id", "cpf", "turma_id", *CELL_KEY
        ),
        tables["formulario_inscricao"].selectExpr(
            "'formulario_inscricao' AS table_name",
            f"{rosters.student_code_sql(APPLICANT)} AS cod",
            "id",
            "cpf",
            *CELL_KEY,
        ),
        tables["turma"].selectExpr(
            "'turma' AS table_name",
            "concat('turma_', turma_id) AS cod",
            "turma_id AS id",
            "*",
        ),
    )


def _with_new_ids(
    admitted_df: DataFrame, students_df: DataFrame, max_new_ids: int
) -> DataFrame:
    """Add a sequential ``new_id`` above the maximum student id, or below the minimum if that would overflow BIGINT."""
    min_id, max_id = students_df.selectExpr(
        "coalesce(min(id), 0)", "coalesce(max(id), 0)"
    ).first()
    id_offset = max_id if max_id + max_new_ids < 2**63 else min_id - max_new_ids - 1
    if id_offset < -(2**63):
        raise InvalidInput(
            "aluno.id leaves no room for new ids at either end of its range"
        )
    return extend(
        with_running_totals(admitted_df, [], ["id"], {"number": "1"}),
        new_id=f"{id_offset}L + number",
    )
