"""After any rerun, the persisted rosters and the result tables come from the same run."""

import pytest

from seatwright import InvalidInput, ReleaseStore, replan, run_plan
from seatwright.cli import OK, main
from seatwright.plans.replanning import reconcile_rosters, get_latest_changes
from seatwright.queries import allocation
from tests import networks
from tests.laws import collect_sorted_tuples

MID_YEAR_SETTINGS = {"otimiza_dentro_do_ano": 1}
UNLISTED_SEATS_SQL = (
    "SELECT id FROM {0}sol_alunos ANTI JOIN {0}base_matriculados USING (id)"
)


def publish_initial_plan(spark, place):
    input_dir = networks.write(place / "in", networks.make_two_school_network())
    store = ReleaseStore(spark, str(place / "out"))
    run_plan(spark, input_dir, store, keep_rosters=True)
    return input_dir, store


def a_plain_rerun_replaces_the_rosters_in_the_store_the_session_and_the_catalog(
    spark, place
):
    input_dir, store = publish_initial_plan(spark, place)
    spark.sql(f"CREATE DATABASE replanned LOCATION '{place / 'catalog'}'")
    store.follow_in("replanned")
    run_plan(spark, input_dir, store.location, MID_YEAR_SETTINGS)
    assert collect_sorted_tuples(reconcile_rosters(store.current())) == [
        ("base_formulario", 8, 8, 0, 0),
        ("base_matriculados", 8, 8, 0, 0),
    ]
    for session, db_prefix in ((spark, ""), (spark.newSession(), "replanned.")):
        assert session.table(f"{db_prefix}sol_alunos").count() == 8
        assert session.sql(UNLISTED_SEATS_SQL.format(db_prefix)).isEmpty()


def replacing_one_table_replaces_the_rosters_and_checks_the_inputs(spark, place):
    _, store = publish_initial_plan(spark, place)
    tables = networks.make_two_school_network(**MID_YEAR_SETTINGS)
    allocation.opened_classes(
        spark, networks.write(place / "mid-year", tables), store.location
    )
    release = store.current()
    assert (
        collect_sorted_tuples(
            reconcile_rosters(release), "considered", "off_roster", "wrong_cell"
        )
        == [(8, 0, 0)] * 2
    )

    tables["aluno"].append(tables["aluno"][0])
    with pytest.raises(InvalidInput):
        allocation.opened_classes(
            spark, networks.write(place / "repeated-id", tables), store.location
        )
    assert store.current() == release


def an_infeasible_rerun_leaves_the_results_their_own_rosters(spark, place):
    input_dir, store = publish_initial_plan(spark, place)
    initial_release = store.current()
    assert replan(
        spark, input_dir, store.location, {**MID_YEAR_SETTINGS, "limite_custo": 1}
    ).isEmpty()
    assert store.current() == initial_release and get_latest_changes(store).isEmpty()
    assert (
        ReleaseStore(spark, f"{store.location}/infeasible")
        .current()
        .read("base_matriculados")
        .count()
        == 8
    )


def every_kind_of_change_is_listed_and_stale_rosters_would_be_noticed(spark, place):
    _, store = publish_initial_plan(spark, place)
    initial_release = store.current()
    tables = networks.make_two_school_network()
    tables["aluno"][0] = (1, "Ana", "c01", 10, 1, 1)
    tables["aluno"][1] = (2, "Bia", "c02", 10, 0, 0)
    tables["formulario_inscricao"].append(
        (20, "found on paper", "f20", 1, 3, 2021, "1/1/2020")
    )
    changes = collect_sorted_tuples(
        replan(spark, networks.write(place / "later", tables), store.location)
    )
    assert changes == [
        ("formulario_20", 1, None, 3, "absent", "seated"),
        ("formulario_5", 1, 3, 3, "waiting", "seated"),
        ("matriculado_1", 1, 2, 1, "seated", "seated"),
        ("matriculado_2", 1, 2, None, "seated", "absent"),
    ]
    store.publish({"notes": spark.range(1)})
    assert (
        main(["changes", store.location, "--save", str(place / "changes")], spark) == OK
    )
    assert collect_sorted_tuples(spark.read.parquet(str(place / "changes"))) == changes

    stale_release = store.publish(
        {
            view: initial_release.read(view)
            for view in ("base_formulario", "base_matriculados")
        }
    )
    assert collect_sorted_tuples(
        reconcile_rosters(stale_release), "off_roster", "wrong_cell"
    ) == [(0, 1), (1, 0)]


def a_budget_cut_unseats_only_applicants_and_needs_rosters_to_compare(spark, place):
    input_dir = networks.write(place / "in", networks.make_two_school_network())
    changes = collect_sorted_tuples(allocation.budget_cut_changes(spark, input_dir))
    assert changes == [
        (f"formulario_{form_id}", 2, 1, 1, "seated", "waiting") for form_id in (6, 7)
    ]
    with pytest.raises(InvalidInput):
        replan(spark, input_dir, str(place / "nothing"))


SCENARIOS = [
    a_plain_rerun_replaces_the_rosters_in_the_store_the_session_and_the_catalog,
    replacing_one_table_replaces_the_rosters_and_checks_the_inputs,
    an_infeasible_rerun_leaves_the_results_their_own_rosters,
    every_kind_of_change_is_listed_and_stale_rosters_would_be_noticed,
    a_budget_cut_unseats_only_applicants_and_needs_rosters_to_compare,
]


@pytest.fixture(scope="module")
def started(background, tmp_path_factory):
    return {
        scenario: background(scenario, tmp_path_factory.mktemp("replanning"))
        for scenario in SCENARIOS
    }


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_replanning(started, scenario):
    started[scenario].result()
