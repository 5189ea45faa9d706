"""Data quality checks on raw inputs: completeness, id uniqueness, referential integrity and conflicting forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from seatwright.errors import InvalidInput
from seatwright.functions.signup_time import parse_signup_time
from seatwright.operators.frames import aggregate, extend, union_by_name
from seatwright.operators.joins import lookup
from seatwright.sources.schemas import ID_COLUMNS, SCHEMAS
from seatwright.sources.scratch import materialize
from seatwright.sources.tables import Tables

# Maps each table to the parent tables it references. A foreign key column has the same name as the parent's id column.
FOREIGN_KEYS = {
    "aluno": ["turma"],
    "turma": ["escola", "serie"],
    "formulario_inscricao": ["escola", "serie"],
    "escola": ["regiao"],
}


def profile_completeness(tables: Tables, table_names: Sequence[str]) -> DataFrame:
    """Count rows, nulls and blank strings for each column of the given tables, in one scan per table."""

    def build_stats_sql(field: StructField) -> str:
        blank_count_sql = (
            f"count_if(trim({field.name}) = '')"
            if field.dataType == StringType()
            else "0L"
        )
        return f"""struct('{field.name}' AS column_name, count(*) AS row_count,
                          count(*) - count({field.name}) AS null_count, {blank_count_sql} AS blank_count)"""

    def profile_table(name: str) -> DataFrame:
        stats_sql = ", ".join(map(build_stats_sql, SCHEMAS[name]))
        return tables[name].selectExpr(
            f"'{name}' AS table_name", f"inline(array({stats_sql}))"
        )

    return union_by_name(*map(profile_table, table_names))


def require_unique_ids(tables: Tables, table_names: Sequence[str]) -> None:
    """Raise ``InvalidInput`` if any of the given tables has a null or duplicate id."""
    keyed_tables = [name for name in table_names if name in ID_COLUMNS]
    id_dfs = [
        tables[name].selectExpr(f"{i} AS source", f"{ID_COLUMNS[name]} AS id")
        for i, name in enumerate(keyed_tables)
    ]
    invalid_ids = (
        union_by_name(*id_dfs)
        .groupBy("source", "id")
        .count()
        .filter("count > 1 OR id IS NULL")
    )
    violations = aggregate(
        invalid_ids, ["source"], ids="count(*)", example="min(id)"
    ).collect()
    if violations:
        messages = (
            f"{keyed_tables[source]}.{ID_COLUMNS[keyed_tables[source]]} has {count} null or repeated ids, such as {example}"
            for source, count, example in sorted(violations)
        )
        raise InvalidInput("; ".join(messages))


def count_orphaned_rows(tables: Tables) -> DataFrame:
    """Count orphaned rows per foreign key. Key values are pre-aggregated so that a hot key is joined only once."""

    def select_foreign_keys(name: str) -> DataFrame:
        columns = [ID_COLUMNS[parent] for parent in FOREIGN_KEYS[name]]
        return extend(
            tables[name].unpivot([], columns, "column_name", "id"),
            table_name=f"'{name}'",
        )

    def select_primary_keys(name: str) -> DataFrame:
        column = ID_COLUMNS[name]
        return tables[name].selectExpr(
            f"'{column}' AS column_name", f"{column} AS id", "true AS found"
        )

    group_cols = ["table_name", "column_name"]
    key_counts = (
        union_by_name(*map(select_foreign_keys, FOREIGN_KEYS))
        .groupBy(*group_cols, "id")
        .count()
    )
    parent_keys = union_by_name(
        *map(
            select_primary_keys,
            sorted({parent for parents in FOREIGN_KEYS.values() for parent in parents}),
        )
    ).distinct()
    values_sql = ", ".join(
        f"('{name}', '{ID_COLUMNS[parent]}', 0L)"
        for name in FOREIGN_KEYS
        for parent in FOREIGN_KEYS[name]
    )
    zero_counts = tables.spark.sql(
        f"VALUES {values_sql} AS links (table_name, column_name, count)"
    )
    is_orphan = "id IS NOT NULL AND found IS NULL"
    return aggregate(
        union_by_name(
            key_counts.join(parent_keys, ["column_name", "id"], "left"), zero_counts
        ),
        group_cols,
        row_count="sum(count)",
        null_rows="sum(IF(id IS NULL, count, 0))",
        orphan_rows=f"sum(IF({is_orphan}, count, 0))",
        orphan_values=f"count_if({is_orphan})",
    )


def parse_signup_times(forms: DataFrame) -> DataFrame:
    """Parse each form's sign-up time and report its status as ``ok``, ``missing`` or ``unreadable``."""
    return forms.withColumn("signed_up", parse_signup_time()).selectExpr(
        "id",
        "signed_up",
        """CASE WHEN signed_up IS NOT NULL THEN 'ok'
                WHEN trim(data_inscricao) <> '' THEN 'unreadable'
                ELSE 'missing' END AS status""",
    )


def find_conflicting_forms(forms: DataFrame) -> DataFrame:
    """Find people whose forms disagree on school or age cohort, or whose retained form is not their earliest.

    Conflicts are detected by comparing min and max, so distinct counts run only for people whose forms disagree.
    """
    with_cohort = extend(forms, cohort="CAST(serie_id AS DECIMAL(20)) - ano_referencia")
    people = aggregate(
        with_cohort.withColumn("signed_up", parse_signup_time()),
        ["cpf"],
        kept_id="min(id)",
        forms="count(*)",
        schools="BIGINT(min(escola_id) IS NOT NULL)",
        cohorts="BIGINT(min(cohort) IS NOT NULL)",
        disagree="min(escola_id) < max(escola_id) OR min(cohort) < max(cohort)",
        earliest_signup="min(signed_up)",
        loses_priority="min(signed_up) IS DISTINCT FROM min_by(signed_up, id)",
    )
    person_key = "coalesce(concat('=', cpf), '')"
    conflicts = materialize(people.filter("disagree OR loses_priority"), "conflicts")
    mismatches = conflicts.filter("disagree").selectExpr(
        f"{person_key} AS person", "forms"
    )
    mismatched_forms = lookup(
        extend(with_cohort, person=person_key),
        mismatches,
        ["person"],
        "inner",
        counted_by="forms",
    )
    distinct_counts = aggregate(
        mismatched_forms,
        ["person"],
        all_schools="count(DISTINCT escola_id)",
        all_cohorts="count(DISTINCT cohort)",
    )
    return (
        extend(conflicts, person=person_key)
        .join(distinct_counts, "person", "left")
        .selectExpr(
            "kept_id",
            "cpf",
            "forms",
            "coalesce(all_schools, schools) AS schools",
            "coalesce(all_cohorts, cohorts) AS cohorts",
            "earliest_signup",
            "loses_priority",
        )
    )
