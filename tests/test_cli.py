"""The CLI forwards its arguments and reports the outcome through its exit code."""

from seatwright import ReleaseStore, Tables
from seatwright.cli import BAD_INPUT, OK, REJECTED, main
from seatwright.sources.exports import write_export
from seatwright.sources.schemas import PLANNING_TABLES
from seatwright.sources.scratch import scratch_scope
from tests.laws import collect_sorted_tuples


def test_plan_reads_csv_exports_and_registers_catalog_views(
    spark, two_schools, tmp_path
):
    tables = Tables.in_folder(spark, two_schools)
    for name in PLANNING_TABLES:
        write_export(tables[name], str(tmp_path / "exports" / f"{name}.csv"))
    spark.sql(f"CREATE DATABASE planning LOCATION '{tmp_path / 'catalog'}'")
    output_dir = str(tmp_path / "results")

    command = [
        "plan",
        str(tmp_path / "exports"),
        output_dir,
        "--format",
        "csv",
        "--database",
        "planning",
        "--set",
    ]
    with scratch_scope(spark):
        assert main([*command, "limite_custo=400"], spark) == OK
        assert main([*command, "qtd_max_alunos=2"], spark) == REJECTED
        assert main([*command, "qtd_max_alunos=0"], spark) == BAD_INPUT
    for roster in ("base_matriculados", "base_formulario"):
        assert (
            len(
                collect_sorted_tuples(
                    spark.newSession().table(f"planning.{roster}"), "cod", "nome"
                )
            )
            == 7
        )
    assert collect_sorted_tuples(
        ReleaseStore(spark, output_dir).current().read("indicadores"), "custo_total"
    ) == [(400,)]
    assert collect_sorted_tuples(
        spark.newSession().table("planning.sol_priorizacao_formulario"), "id"
    ) == [(1,), (2,), (3,)]
