"""Attribute each student's status change after a re-plan to a cause that staff can explain to a family.

For an applicant who stays in the same cell, three factors decide a gained or lost seat, all measured in seats: the
capacity of the cell's open classes, the enrolled students, who take priority, and the applicants ahead in the queue.
Only published tables are read. Long queues are numbered in shards, and totals for skewed cells use a salted join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwright.operators.frames import aggregate, extend, union_by_name, sum_measures
from seatwright.operators.joins import lookup
from seatwright.operators.sequences import with_running_totals
from seatwright.plans.network import ROSTER_VIEWS
from seatwright.plans.replanning import get_keyed_changes
from seatwright.sources.releases import Release
from seatwright.sources.schemas import APPLICANT, CELL_KEY
from seatwright.sources.scratch import materialize

_CELL_CHANGE_COLUMNS = ["capacity_change", "enrolled_change"]

_CAUSE_SQL = """
    CASE WHEN status_before = 'absent' THEN 'joined'
         WHEN status_after = 'absent' THEN 'left'
         WHEN serie_before <> serie_after OR escola_before <> escola_after THEN 'other_cell'
         WHEN strongest <= 0 THEN 'funding'
         WHEN strongest = by_capacity THEN 'capacity'
         WHEN strongest = by_enrolled THEN 'continuing_students'
         ELSE 'queue'
    END"""


def explain_changes(old_release: Release, new_release: Release) -> DataFrame:
    """Return the :func:`~seatwright.plans.replanning.changes` between two releases, with a ``cause`` and its metrics.

    ``place_before`` and ``place_after`` are an applicant's queue positions. ``capacity_change`` and
    ``enrolled_change`` refer to the student's latest cell. The cause is ``joined``, ``left`` or ``other_cell`` if the
    student's own record changed. Otherwise it is whichever of ``capacity``, ``continuing_students`` and ``queue``
    contributed most to the change, with ties broken in that order. If none contributed, the cause is ``funding``.
    """
    # Use ``id`` as the join key for the queues, because it is much smaller than ``cod``.
    changes_df = materialize(get_keyed_changes(old_release, new_release), "changes")
    base_changes_df = changes_df.drop("kind", "id")
    for release, suffix in ((old_release, "before"), (new_release, "after")):
        queue_df = _get_queue_positions(release, suffix)
        join_condition = (changes_df["id"] == queue_df["id"]) & (
            changes_df["kind"] == APPLICANT
        )
        changes_df = changes_df.join(queue_df, join_condition, "left").drop(
            queue_df["id"]
        )
    cell_deltas_df = aggregate(
        union_by_name(
            *_get_signed_cell_counts(old_release, -1),
            *_get_signed_cell_counts(new_release, 1),
        ),
        CELL_KEY,
        **sum_measures(*_CELL_CHANGE_COLUMNS),
    )
    keyed_df = extend(changes_df, serie_id="coalesce(serie_after, serie_before)")
    roster_keys_df = union_by_name(
        *(
            release.read(view).select(*CELL_KEY)
            for release in (old_release, new_release)
            for view in ROSTER_VIEWS
        )
    )
    enriched_df = lookup(
        keyed_df,
        materialize(cell_deltas_df, "cell-changes"),
        CELL_KEY,
        spread_by="cod",
        counted_by=roster_keys_df,
    )

    direction_sql = "IF(status_after = 'seated', 1, -1)"
    contributions_df = extend(
        enriched_df.fillna(0, _CELL_CHANGE_COLUMNS),
        by_capacity=f"{direction_sql} * capacity_change",
        by_enrolled=f"{direction_sql} * -enrolled_change",
        by_queue=f"{direction_sql} * (place_before - place_after)",
    )
    attributed_df = extend(
        extend(
            contributions_df, strongest="greatest(by_capacity, by_enrolled, by_queue)"
        ),
        cause=_CAUSE_SQL,
    )
    return attributed_df.select(
        *base_changes_df.columns,
        "place_before",
        "place_after",
        *_CELL_CHANGE_COLUMNS,
        "cause",
    )


def _get_queue_positions(release: Release, suffix: str) -> DataFrame:
    applicants_df = release.read(ROSTER_VIEWS[1]).select("id", *CELL_KEY, "signup_rank")
    queue_df = with_running_totals(
        applicants_df, CELL_KEY, ["-signup_rank", "id"], {"place": "1"}
    )
    return queue_df.selectExpr(
        "id", f"escola_id AS escola_{suffix}", f"BIGINT(place) AS place_{suffix}"
    )


def _get_signed_cell_counts(release: Release, sign: int) -> list[DataFrame]:
    """Return rows that sum to each cell's capacity and enrollment, times ``sign``. Roster-only releases have no capacity."""
    count_dfs = [
        release.read(ROSTER_VIEWS[0]).selectExpr(
            *CELL_KEY, "0L AS capacity_change", f"{sign}L AS enrolled_change"
        )
    ]
    if "sol_turmas" in release.tables():
        count_dfs.append(
            release.read("sol_turmas").selectExpr(
                *CELL_KEY, f"{sign}L * qtd_max_alunos AS capacity_change"
            )
        )
    return count_dfs
