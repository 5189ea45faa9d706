"""Track each student's status across the releases published to a location, as a type 2 slowly changing dimension.

Each row is a *validity interval*: consecutive releases in which a student had the same school, grade and status (seated
or waiting). It runs from ``since_release`` (inclusive) to ``until_release`` (exclusive, null while current). A student
has no interval while on neither roster. Most releases change few students, so the history is only slightly larger than
one pair of rosters, and it supports point-in-time queries even after the releases themselves have expired.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame

from seatwright.errors import InvalidInput
from seatwright.operators.frames import aggregate, extend, union_by_name
from seatwright.operators.rosters import union_rosters
from seatwright.plans.network import ROSTER_VIEWS
from seatwright.plans.replanning import STUDENT_KINDS, get_roster_statuses
from seatwright.sources.releases import Release, ReleaseStore
from seatwright.sources.schemas import CELL_KEY

HISTORY_TABLE = "seat_history"

_STATUS_COLUMNS = [*CELL_KEY, "status"]


def record_history(store: ReleaseStore) -> DataFrame:
    """Incrementally update ``<location>/history`` from the releases in ``store``, and return the full history.

    Only releases published since the last call are read. The history release takes the number of the last release it
    covers, so the update is idempotent: repeating it, or retrying after a failure, adds no duplicates.
    """
    history_store = ReleaseStore(store.spark, f"{store.location}/history")
    history_release = history_store.current()
    unprocessed_releases = takewhile(
        lambda release: history_release is None
        or release.number > history_release.number,
        store.history(),
    )
    new_releases = [
        release for release in unprocessed_releases if release.wrote(ROSTER_VIEWS[0])
    ][::-1]
    if new_releases:
        history_release = history_store.append(
            {
                HISTORY_TABLE: extend_status_history(
                    history_release and history_release.read(HISTORY_TABLE),
                    new_releases,
                )
            },
            new_releases[-1].number,
        )
    if history_release is None:
        raise InvalidInput(
            f"{store.location} holds no rosters; publish a plan that keeps them first"
        )
    return history_release.read(HISTORY_TABLE)


def extend_status_history(
    history_df: DataFrame | None, releases: Sequence[Release]
) -> DataFrame:
    """Merge ``releases``, ordered oldest first, into the validity intervals in ``history_df``.

    One window covers all releases, with at most one row per release in each partition. Closed intervals are not shuffled.
    """
    snapshot_dfs = [
        _get_run_snapshot(release, position)
        for position, release in enumerate(releases, start=1)
    ]
    closed_dfs = []
    if history_df is not None:
        snapshot_dfs.append(
            extend(
                history_df.filter("until_release IS NULL").drop("until_release"),
                place="0",
            )
        )
        closed_dfs.append(history_df.filter("until_release IS NOT NULL"))

    # Gaps and islands: ``place - row_number()`` is constant across a student's consecutive rows with the same cell and status.
    window_spec = f"PARTITION BY cod, {', '.join(_STATUS_COLUMNS)} ORDER BY place"
    islands_df = extend(
        union_by_name(*snapshot_dfs), spell=f"place - row_number() OVER ({window_spec})"
    )
    intervals_df = aggregate(
        islands_df,
        ["cod", *_STATUS_COLUMNS, "spell"],
        since_release="min(since_release)",
        until_release=f"get(array({', '.join(f'{release.number}L' for release in releases)}), max(place))",
    )
    return union_by_name(intervals_df.drop("spell"), *closed_dfs)


def get_statuses_as_of(history_df: DataFrame, release_number: int) -> DataFrame:
    """Return the school, grade and status of every student on a roster as of ``release_number``."""
    as_of_condition = f"since_release <= {release_number:d} AND coalesce(until_release > {release_number:d}, true)"
    return history_df.filter(as_of_condition).select("cod", *_STATUS_COLUMNS)


def _get_run_snapshot(release: Release, position: int) -> DataFrame:
    statuses_df = union_rosters(
        *(get_roster_statuses(release, kind) for kind in STUDENT_KINDS)
    )
    return statuses_df.selectExpr(
        "cod",
        *_STATUS_COLUMNS,
        f"{release.number}L AS since_release",
        f"{position} AS place",
    )
