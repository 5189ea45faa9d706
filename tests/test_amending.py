"""An amended plan satisfies every constraint and preserves existing seat assignments where possible."""

import random

import pytest

from seatwright import InvalidInput, ReleaseStore, amend_plan, run_plan
from seatwright.cli import OK, REJECTED, main
from seatwright.operators.frames import extend
from seatwright.plans.replanning import reconcile_rosters
from tests import networks
from tests.conftest import configure_large_data_session
from tests.laws import assert_valid_amendment, collect_sorted_tuples

FORMS_TABLE = "formulario_inscricao"


def publish_initial_plan(spark, place, tables, **options):
    input_dir = networks.write(place / "in", tables)
    store = ReleaseStore(spark, str(place / "out"))
    return (
        input_dir,
        store,
        run_plan(spark, input_dir, store, keep_rosters=True, **options).release,
    )


def unchanged_inputs_change_no_table_and_a_failure_publishes_nothing(spark, place):
    input_dir, store, initial_release = publish_initial_plan(
        spark, place, networks.make_two_school_network()
    )
    assert (
        main(["amend", input_dir, store.location, "--set", "limite_custo=369"], spark)
        == REJECTED
    )
    assert store.current() == initial_release
    assert main(["amend", input_dir, store.location], spark) == OK
    amended_release = store.current()
    assert amended_release.tables() == initial_release.tables() and all(
        map(amended_release.wrote, amended_release.tables())
    )
    for table in initial_release.tables():
        columns = ["budget", "score", "objective"] if table == "report" else []
        assert amended_release.read(table).dtypes == initial_release.read(table).dtypes
        assert collect_sorted_tuples(
            amended_release.read(table), *columns
        ) == collect_sorted_tuples(initial_release.read(table), *columns)
    with pytest.raises(InvalidInput):
        amend_plan(spark, input_dir, str(place / "nothing"))


def a_freed_seat_goes_to_the_earliest_form_and_no_offer_is_taken_back(spark, place):
    tables = networks.make_two_school_network()
    _, store, initial_release = publish_initial_plan(spark, place, tables)
    classes_df = initial_release.read("sol_turmas")
    offers_df = initial_release.read("sol_priorizacao_formulario")
    store.publish({"sol_turmas": extend(classes_df, aprova="1")})
    store.publish({"sol_priorizacao_formulario": extend(offers_df, status_id="2")})
    tables["aluno"][0] = (1, "Ana", "c01", 10, 1, 1)
    tables["aluno"][6] = (7, "Gil", "c07", 12, 0, 0)
    tables[FORMS_TABLE] += [
        (n, "found on paper", f"f{n}", 1, 3, 2021, f"{30 - n}/1/2020") for n in (20, 21)
    ]
    assert collect_sorted_tuples(
        amend_plan(spark, networks.write(place / "later", tables), store.location)
    ) == [
        ("formulario_21", None, 5, "added"),
        ("matriculado_1", 1, 8, "moved"),
        ("matriculado_7", 5, None, "removed"),
    ]
    amended_release = store.current()
    approved_classes = [
        (*row, 1) for row in collect_sorted_tuples(classes_df, "turma_id", "nome")
    ]
    assert collect_sorted_tuples(
        spark.table("sol_turmas"), "turma_id", "nome", "aprova"
    ) == [*approved_classes, (8, None, None)]
    assert collect_sorted_tuples(
        amended_release.read("sol_priorizacao_formulario").filter("status_id IS NULL"),
        "id",
    ) == [(21,)]
    assert (
        collect_sorted_tuples(
            reconcile_rosters(amended_release), "off_roster", "wrong_cell"
        )
        == [(0, 0)] * 2
    )


def a_churned_network_keeps_every_rule_when_money_runs_out(spark, place):
    tables = networks.make_random_network(5, schools=6, classes=30, forms=150, times=40)
    rng = random.Random(5)
    _, store, initial_release = publish_initial_plan(
        spark, place, tables, funding_percent=0
    )
    ((cost,),) = collect_sorted_tuples(
        initial_release.read("indicadores"), "custo_total"
    )
    tables["aluno"] = [
        (*student[:5], int(rng.random() < 0.9)) for student in tables["aluno"]
    ]
    tables["parametro"] = networks.make_parameter_rows(limite_custo=cost - 35)
    input_dir = networks.write(place / "later", tables)
    moves_df = amend_plan(
        configure_large_data_session(spark), input_dir, store.location
    )
    assert_valid_amendment(initial_release, store.current(), input_dir, moves_df)
    assert set(collect_sorted_tuples(moves_df, "action")) == {("added",), ("removed",)}
    assert collect_sorted_tuples(
        store.current().read("indicadores"), "custo_total"
    ) == [(cost - 40,)]


SCENARIOS = [
    unchanged_inputs_change_no_table_and_a_failure_publishes_nothing,
    a_freed_seat_goes_to_the_earliest_form_and_no_offer_is_taken_back,
    a_churned_network_keeps_every_rule_when_money_runs_out,
]


@pytest.fixture(scope="module")
def started(background, tmp_path_factory):
    return {
        scenario: background(scenario, tmp_path_factory.mktemp("amending"))
        for scenario in SCENARIOS
    }


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_amendment_scenario(started, scenario):
    started[scenario].result()
