"""A derived network reuses cached stages that are still valid and produces the same plan as a fresh run."""

import pytest
from pyspark.sql import functions as F

from seatwright import Network, run_plan
from seatwright.errors import InvalidSetting
from tests import networks
from tests.laws import collect_sorted_tuples

FORMS_TABLE = "formulario_inscricao"
BINDING_BUDGET = 500


@pytest.fixture(scope="module")
def planned(spark, two_schools, tmp_path_factory) -> Network:
    """Return a network with every stage materialized and bucketing enabled."""
    session = spark.newSession()
    session.conf.set("spark.seatwright.bucketBytes", "1000")
    return run_plan(
        session,
        two_schools,
        str(tmp_path_factory.mktemp("out")),
        {"limite_custo": BINDING_BUDGET},
    ).plan.network


def publish_and_collect(spark, source, location, **overrides) -> dict[str, list]:
    release = run_plan(
        spark, source, str(location), overrides, keep_rosters=True
    ).release
    return {
        table: collect_sorted_tuples(release.read(table)) for table in release.tables()
    }


def with_stored_settings(network: Network, **settings) -> Network:
    return network.with_parameters(
        networks.to_dataframe(
            network.spark, "parametro", networks.make_parameter_rows(**settings)
        )
    )


def test_changed_budget_reuses_cells_and_funding(planned):
    derived_network = planned.under(
        planned.settings.replace(limite_custo=BINDING_BUDGET + 1)
    )
    assert derived_network.cells is planned.cells
    assert derived_network.funding is planned.funding


@pytest.mark.parametrize(
    "settings", [{"limite_custo": 520}, {"limite_custo": 520, "custo_aluno": 5}]
)
def test_changed_stored_settings_match_fresh_run(spark, planned, tmp_path, settings):
    input_dir = networks.write(
        tmp_path / "in", networks.make_two_school_network(**settings)
    )
    expected = publish_and_collect(spark.newSession(), input_dir, tmp_path / "new")
    assert (
        publish_and_collect(
            planned.spark,
            with_stored_settings(planned, **settings),
            tmp_path / "shared",
        )
        == expected
    )


def test_changed_stored_settings_are_validated(planned, tmp_path):
    with pytest.raises(InvalidSetting, match="limite_custo is out_of_range"):
        run_plan(
            planned.spark,
            with_stored_settings(planned, limite_custo=-1),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_changed_signup_times_match_fresh_run(spark, planned, two_schools, tmp_path):
    tables = networks.read(two_schools)
    for form in tables[FORMS_TABLE]:
        form["data_inscricao"] = (
            "unreadable" if form["id"] == 2 else f"{20 - form['id']}/01/2020"
        )
    input_dir = networks.write(tmp_path / "in", tables)
    expected = publish_and_collect(
        spark.newSession(), input_dir, tmp_path / "new", limite_custo=520
    )

    derived_network = planned.with_signup_times(
        F.expr("IF(id = 2, 'unreadable', concat(20 - id, '/01/2020'))")
    )
    assert (
        publish_and_collect(
            planned.spark, derived_network, tmp_path / "shared", limite_custo=520
        )
        == expected
    )
    assert derived_network.screened_enrolled is planned.screened_enrolled
    assert derived_network.records is planned.records
