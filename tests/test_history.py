"""The seat history (SCD Type 2) reproduces every run's statuses, regardless of when or how often it is recorded."""

import random

import pytest

from seatwright import InvalidInput, ReleaseStore
from seatwright.cli import OK, main
from seatwright.operators.frames import create_summary_df
from seatwright.plans.history import record_history, get_statuses_as_of
from seatwright.plans.network import ROSTER_VIEWS
from seatwright.plans.run import RESULT_TABLES
from seatwright.sources.releases import Release
from seatwright.sources.schemas import APPLICANT, ENROLLED
from tests.laws import collect_sorted_tuples

ROSTER_SCHEMA = "cod STRING, id BIGINT, cpf STRING, escola_id BIGINT, serie_id BIGINT"


def publish_random_run(store, rng, num_students):
    """Publish random rosters and seat assignments, and return the release number and its student statuses."""
    tables, statuses = {}, set()
    for kind, roster_view, result_table in zip(
        (ENROLLED, APPLICANT), ROSTER_VIEWS, RESULT_TABLES
    ):
        student_ids = [n for n in range(num_students) if rng.random() < 0.8]
        roster_rows = [
            (f"{kind}_{n}", n, None, 1, rng.choice([1, 1, 1, 2])) for n in student_ids
        ]
        seated_ids = {row[1] for row in roster_rows if rng.random() < 0.7}
        tables[roster_view] = create_summary_df(store.spark, roster_rows, ROSTER_SCHEMA)
        tables[result_table] = create_summary_df(
            store.spark, [(n,) for n in seated_ids], "id BIGINT"
        )
        statuses |= {
            (cod, *cell, "seated" if n in seated_ids else "waiting")
            for cod, n, _, *cell in roster_rows
        }
    return store.publish(tables).number, statuses


def expected_spells(runs):
    closed_intervals, open_intervals = [], {}
    for release_number, statuses in runs:
        closed_intervals += [
            (*status, valid_from, release_number)
            for status, valid_from in open_intervals.items()
            if status not in statuses
        ]
        open_intervals = {
            status: open_intervals.get(status, release_number) for status in statuses
        }
    return sorted(
        [
            *closed_intervals,
            *(
                (*status, valid_from, None)
                for status, valid_from in open_intervals.items()
            ),
        ]
    )


def test_incremental_history_matches_run_by_run_reference(spark, tmp_path, monkeypatch):
    store = ReleaseStore(spark, str(tmp_path / "plans"))
    rng = random.Random(3)
    runs = []
    for roster_sizes in ([30, 30, 30], [30], [0, 30]):
        runs += [
            publish_random_run(store, rng, num_students)
            for num_students in roster_sizes
        ]
        store.publish({"notes": spark.range(1)})
        assert collect_sorted_tuples(record_history(store)) == expected_spells(runs)

    tables_read, original_read = [], Release.read
    monkeypatch.setattr(
        Release,
        "read",
        lambda release, table: tables_read.append(table)
        or original_read(release, table),
    )
    history_df = record_history(store)
    assert tables_read == ["seat_history"]
    for release_number, statuses in runs:
        assert (
            set(collect_sorted_tuples(get_statuses_as_of(history_df, release_number)))
            == statuses
        )
    assert (
        main(
            [
                "history",
                store.location,
                "--release",
                "4",
                "--save",
                str(tmp_path / "then"),
            ],
            spark,
        )
        == OK
    )
    assert (
        set(collect_sorted_tuples(spark.read.parquet(str(tmp_path / "then"))))
        == runs[2][1]
    )


def test_record_history_raises_without_rosters(spark, tmp_path):
    with pytest.raises(InvalidInput):
        record_history(ReleaseStore(spark, str(tmp_path)))
