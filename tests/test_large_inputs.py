"""Large-input code paths return the same rows as small-input ones and avoid shuffling wide columns. All data is synthetic."""

import random
import re

import pytest

from seatwright import Network, ReleaseStore, run_plan
from seatwright.operators import audits, quality
from seatwright.operators.frames import create_summary_df
from seatwright.plans.amending import amend_plan
from seatwright.plans.causes import explain_changes
from seatwright.plans.draft import Draft
from seatwright.plans.replanning import changes
from seatwright.queries import allocation
from seatwright.sources.schemas import ENROLLED
from tests import networks
from tests.events import recorded
from tests.laws import collect_sorted_tuples

FORMS_TABLE = "formulario_inscricao"
NAME_BYTES = 100_000


def make_low_threshold_session(spark):
    """Create a session that treats tables of a few kilobytes as large: no automatic broadcast joins and tiny buckets."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.seatwright.bucketBytes", "1000")
    return session


@pytest.fixture(scope="module")
def long_names(two_schools, tmp_path_factory) -> str:
    """Write the two-school network with names so long that shuffling them would dominate the shuffle size."""
    tables = networks.read(two_schools)
    rng = random.Random(1)
    for row in (*tables["aluno"], *tables[FORMS_TABLE]):
        row["nome"] = rng.randbytes(NAME_BYTES // 2).hex()
    return networks.write(tmp_path_factory.mktemp("long-names"), tables)


@pytest.fixture
def wide_spark(spark):
    session = make_low_threshold_session(spark)
    session.conf.set("spark.seatwright.bucketBytes", str(2 * NAME_BYTES))
    return session


@pytest.fixture(scope="module")
def releases(spark, two_schools, tmp_path_factory):
    store = ReleaseStore(spark, str(tmp_path_factory.mktemp("releases")))
    run_overrides = ({}, {"limite_custo": 500})
    return [
        run_plan(spark, two_schools, store, overrides, keep_rosters=True).release
        for overrides in run_overrides
    ]


def count_matching_plans(event_log, pattern: str) -> int:
    return sum(bool(re.search(pattern, plan)) for plan in event_log.plans)


def count_column_shuffles(column: str, event_log) -> int:
    return sum(
        len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[.*\b{column}#", plan))
        for plan in event_log.plans
    )


def test_roster_reruns_do_not_shuffle_names(wide_spark, long_names, tmp_path):
    with recorded(wide_spark, tmp_path) as event_log:
        actual = collect_sorted_tuples(
            allocation.roster_rerun_agreement(wide_spark, long_names),
            "off_roster",
            "wrong_cell",
        )
    assert actual == [(0, 0)] * 8
    assert event_log.shuffled("Bytes") < 5 * NAME_BYTES
    assert not [
        table
        for table in wide_spark.catalog.listTables()
        if table.name.startswith("seatwright_")
    ]


def test_seat_history_deduplicates_each_distinct_roster_once(
    spark, two_schools, tmp_path
):
    with recorded(spark, tmp_path) as event_log:
        assert not allocation.seat_history(spark.newSession(), two_schools).isEmpty()
    assert count_matching_plans(event_log, "partial_min_by") == 4


def test_budget_cut_deduplicates_rosters_once(spark, two_schools, tmp_path):
    with recorded(spark, tmp_path) as event_log:
        actual = collect_sorted_tuples(
            allocation.budget_cut_changes(spark.newSession(), two_schools),
            "status_before",
            "status_after",
        )
    assert set(actual) == {("seated", "waiting")}
    assert count_matching_plans(event_log, "partial_min_by") == 2


def test_queue_position_join_does_not_read_student_codes(releases, capsys):
    explain_changes(*releases).explain("formatted")
    assert not re.search(r"ReadSchema: struct<cod:", capsys.readouterr().out)


def test_amend_plan_does_not_shuffle_names(wide_spark, long_names, tmp_path):
    run_plan(wide_spark, long_names, str(tmp_path / "out"))
    with recorded(wide_spark, tmp_path) as event_log:
        assert amend_plan(wide_spark, long_names, str(tmp_path / "out")).isEmpty()
    assert event_log.shuffled("Bytes") < 5 * NAME_BYTES


def test_release_diff_joins_on_id(releases, capsys):
    changes(*releases).explain("formatted")
    assert not re.search(r"(Left|Right) keys \[1\]: \[cod#", capsys.readouterr().out)


def test_applicants_are_ranked_once_for_queue_and_roster(
    wide_spark, long_names, tmp_path
):
    with recorded(wide_spark, tmp_path) as event_log:
        run_plan(wide_spark, long_names, str(tmp_path / "out"), keep_rosters=True)
    assert count_matching_plans(event_log, r"shiftrightunsigned|seconds#\d+L >>> ") == 1


def test_run_with_binding_budget_does_not_shuffle_names(
    wide_spark, long_names, tmp_path
):
    with recorded(wide_spark, tmp_path) as event_log:
        assert (
            run_plan(
                wide_spark, long_names, str(tmp_path / "out"), {"limite_custo": 500}
            ).status
            == "optimal"
        )
    assert event_log.shuffled("Bytes") < 5 * NAME_BYTES


def test_year_rollover_shuffles_only_waitlisted_names(
    spark, wide_spark, long_names, tmp_path
):
    expected = collect_sorted_tuples(
        allocation.year_rollover(spark.newSession(), long_names)
    )
    with recorded(wide_spark, tmp_path) as event_log:
        assert (
            collect_sorted_tuples(allocation.year_rollover(wide_spark, long_names))
            == expected
        )
    assert count_column_shuffles("nome", event_log) == 1


def test_distinct_counts_are_computed_only_for_conflicting_forms(spark, tmp_path):
    forms = [
        {"id": n, "cpf": str(n), "escola_id": 1, "serie_id": 2, "ano_referencia": 2020}
        for n in range(500)
    ]
    forms += [
        {"id": 500 + n, "escola_id": n % 3, "serie_id": n % 2, "ano_referencia": 1}
        for n in range(9)
    ]
    with recorded(spark, tmp_path) as event_log:
        conflicts_df = quality.find_conflicting_forms(
            networks.to_dataframe(spark, FORMS_TABLE, forms)
        )
        assert collect_sorted_tuples(
            conflicts_df, "kept_id", "forms", "schools", "cohorts"
        ) == [(500, 9, 3, 2)]
    assert event_log.shuffled("Records") < 1.2 * len(forms)


def test_cohort_audit_avoids_expand_operator(spark, capsys):
    schema = "id BIGINT, escola_id BIGINT, serie_id BIGINT, cluster BIGINT"
    enrolled_df = create_summary_df(
        spark, [(n, 1, 1, n // 2) for n in range(4)], schema
    )
    seat_rows = [(ENROLLED, 0, 7), (ENROLLED, 0, 8), (ENROLLED, 2, 9), (ENROLLED, 3, 9)]
    violations_df = audits.check_cohorts_intact(
        enrolled_df,
        create_summary_df(spark, seat_rows, "kind STRING, id BIGINT, turma_id BIGINT"),
    )
    assert collect_sorted_tuples(
        violations_df, "cluster", "size", "unseated", "classes"
    ) == [(0, 2, 1, 2), (1, 2, 0, 1)]
    violations_df.explain()
    assert "Expand" not in capsys.readouterr().out


def test_bucketed_run_publishes_same_tables_with_zstd_compression(
    spark, wide_spark, long_names, tmp_path
):
    unbucketed, bucketed = (
        run_plan(session, long_names, str(tmp_path / name), keep_rosters=True).release
        for name, session in (("plain", spark.newSession()), ("bucketed", wide_spark))
    )
    for table in unbucketed.tables():
        assert bucketed.read(table).schema == unbucketed.read(table).schema
        assert collect_sorted_tuples(bucketed.read(table)) == collect_sorted_tuples(
            unbucketed.read(table)
        )
    assert all(
        name.endswith(".zstd.parquet")
        for name in bucketed.read("base_formulario").inputFiles()
    )


def test_draft_audit_uses_bucketed_join_for_seats_and_rosters(spark, tmp_path):
    input_dir = networks.write(
        tmp_path / "in",
        networks.make_draft_network(enrolled=[(1, 2), (99, 1)], applicants=[(1, 77)]),
    )
    unbucketed_store = ReleaseStore(spark, str(tmp_path / "plain"))
    session = make_low_threshold_session(spark)
    expected = collect_sorted_tuples(
        Draft(Network.open(spark, input_dir)).audit(unbucketed_store)
    )
    bucketed_store = ReleaseStore(session, str(tmp_path / "bucketed"))
    with recorded(session, tmp_path) as event_log:
        assert (
            collect_sorted_tuples(
                Draft(Network.open(session, input_dir)).audit(bucketed_store)
            )
            == expected
        )
    assert collect_sorted_tuples(
        bucketed_store.current().read("violations")
    ) == collect_sorted_tuples(unbucketed_store.current().read("violations"))
    assert not count_matching_plans(
        event_log, r"hashpartitioning\(kind#\d+, id#\d+L, \d+\)"
    )
    assert count_matching_plans(event_log, "Bucketed: true")
