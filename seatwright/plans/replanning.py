"""Rerun planning over a published plan and report the changes for each student.

Comparisons read only published tables, so they work in any later session without recomputing a plan.
All joins use student or class keys, so large schools cannot cause data skew.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from seatwright.errors import InvalidInput
from seatwright.operators.frames import extend, union_by_name, create_summary_df
from seatwright.operators.rosters import student_code_sql
from seatwright.plans.network import ROSTER_VIEWS, Network
from seatwright.plans.run import RESULT_TABLES, run_plan
from seatwright.sources.releases import Release, ReleaseStore
from seatwright.sources.schemas import APPLICANT, CELL_KEY, ENROLLED
from seatwright.sources.scratch import scratch_scope
from seatwright.sources.tables import Tables

STUDENT_KINDS = (ENROLLED, APPLICANT)
"""Student kinds, in the same order as their roster views and seat tables."""

CHANGE_SCHEMA = "cod STRING, escola_id BIGINT, serie_before BIGINT, serie_after BIGINT, status_before STRING, status_after STRING"


def replan(
    spark: SparkSession,
    source: str | Tables | Network,
    location: str,
    overrides: Mapping[str, int] | None = None,
    funding_percent: int | None = None,
) -> DataFrame:
    """Run a standard plan, publish it to a ``location`` that already has rosters, and return the :func:`changes`.

    An infeasible plan leaves the previous plan in place and produces no changes.
    """
    store = ReleaseStore(spark, location)
    before = _require_roster_release(store)
    with scratch_scope(spark):
        after = run_plan(spark, source, store, overrides, funding_percent).release
    return (
        changes(before, after) if after else create_summary_df(spark, [], CHANGE_SCHEMA)
    )


def get_latest_changes(store: ReleaseStore) -> DataFrame:
    """Return the :func:`changes` from the latest run that replaced the rosters; empty if it was the first run."""
    return changes(*get_releases_around_latest_run(store))


def get_releases_around_latest_run(store: ReleaseStore) -> tuple[Release, Release]:
    """Return the releases before and after the latest run that replaced the rosters.

    Both are the current release if it was the first run. Later audits and other jobs do not affect the comparison.
    """
    current = _require_roster_release(store)
    view_name = ROSTER_VIEWS[0]
    previous_releases = (
        release
        for release in store.history()
        if release.holders.get(view_name) not in (None, current.holders[view_name])
    )
    return next(previous_releases, current), current


def changes(before: Release, after: Release) -> DataFrame:
    """Return each ``cod`` whose target grade or status (seated, waiting or absent) differs between two releases.

    The grade is null for absent students. Class ids are not compared because they are not stable across plans.
    """
    return get_keyed_changes(before, after).drop("kind", "id")


def get_keyed_changes(before: Release, after: Release) -> DataFrame:
    """Return the :func:`changes` with each student's ``kind`` and ``id`` included as join keys."""

    def read_snapshot(release: Release, kind: str, suffix: str) -> DataFrame:
        column_mapping = {
            "escola_id": f"escola_{suffix}",
            "serie_id": f"serie_{suffix}",
            "status": f"status_{suffix}",
        }
        # Null out codes that can be derived from the id to reduce shuffle size.
        return get_roster_statuses(
            release, kind, f"nullif(cod, {student_code_sql(kind)}) AS cod_{suffix}"
        ).withColumnsRenamed(column_mapping)

    def join_snapshots(kind: str) -> DataFrame:
        # Both sides are already partitioned by id, so this join needs no extra shuffle.
        joined_df = read_snapshot(before, kind, "before").join(
            read_snapshot(after, kind, "after"), "id", "full"
        )
        return extend(
            joined_df,
            kind=f"'{kind}'",
            cod=f"coalesce(cod_after, cod_before, {student_code_sql(kind)})",
        )

    comparison_df = union_by_name(*map(join_snapshots, STUDENT_KINDS)).fillna(
        "absent", ["status_before", "status_after"]
    )
    return comparison_df.filter(
        "status_before <> status_after OR serie_before <> serie_after"
    ).selectExpr(
        "kind",
        "id",
        "cod",
        "coalesce(escola_after, escola_before) AS escola_id",
        "serie_before",
        "serie_after",
        "status_before",
        "status_after",
    )


def get_seat_statuses(
    read_table: Callable[[str], DataFrame], published_tables: Collection[str]
) -> DataFrame:
    """Return the students on both rosters with a ``seated`` flag, which is false if no results are published."""
    return union_by_name(
        *(
            _get_seat_statuses_for_kind(kind, read_table, published_tables)
            for kind in STUDENT_KINDS
        )
    )


def get_roster_statuses(release: Release, kind: str, *extra_exprs: str) -> DataFrame:
    """Return the ``id``, cell and ``status`` (seated or waiting) of each student on the roster for ``kind``."""
    statuses_df = _get_seat_statuses_for_kind(kind, release.read, release.tables())
    return statuses_df.selectExpr(
        "id", *CELL_KEY, "IF(seated, 'seated', 'waiting') AS status", *extra_exprs
    )


def _get_seat_statuses_for_kind(
    kind: str, read_table: Callable[[str], DataFrame], published_tables: Collection[str]
) -> DataFrame:
    view_name = ROSTER_VIEWS[STUDENT_KINDS.index(kind)]
    seat_table = RESULT_TABLES[STUDENT_KINDS.index(kind)]
    roster_df = read_table(view_name).selectExpr(
        f"'{view_name}' AS view_name", "cod", "id", "cpf", *CELL_KEY
    )
    seated_df = (
        read_table(seat_table)
        if seat_table in published_tables
        else roster_df.filter("false")
    )
    flagged_df = roster_df.join(
        seated_df.selectExpr("id", "true AS seated"), "id", "left"
    )
    return flagged_df.selectExpr(*roster_df.columns, "seated IS NOT NULL AS seated")


def reconcile_rosters(release: Release) -> DataFrame:
    """Count the students ``considered`` and ``seated`` for each roster.

    ``off_roster`` counts seats with no matching roster row, and ``wrong_cell`` counts seats in a class whose school or
    grade differs from the roster's. Both are 0 when the rosters and results come from the same run.
    """
    *seat_tables, class_table = RESULT_TABLES
    cell_sql = f"struct({', '.join(CELL_KEY)})"
    count_dfs = []
    for view_name, seat_table in zip(ROSTER_VIEWS, seat_tables):
        students_df = release.read(view_name).selectExpr("id", f"{cell_sql} AS wanted")
        if {seat_table, class_table} <= set(release.tables()):
            classes_df = release.read(class_table).selectExpr(
                "turma_id", f"{cell_sql} AS given"
            )
            seats_df = (
                release.read(seat_table)
                .select("id", "turma_id")
                .join(classes_df, "turma_id", "left")
            )
            students_df = students_df.join(seats_df, "id", "full")
        else:
            students_df = extend(students_df, turma_id="NULL", given="wanted")
        count_dfs.append(
            students_df.selectExpr(
                f"'{view_name}' AS view_name",
                "count(wanted) AS considered",
                "count(turma_id) AS seated",
                "count_if(wanted IS NULL) AS off_roster",
                "count_if(wanted <> given) AS wrong_cell",
            )
        )
    return union_by_name(*count_dfs)


def _require_roster_release(store: ReleaseStore) -> Release:
    if not store.tables().issuperset(ROSTER_VIEWS):
        raise InvalidInput(
            f"{store.location} holds no rosters to compare with; publish a plan that keeps them first"
        )
    return store.current()
