"""Recovery drills that simulate re-planning and a crash on the storage that will hold production results."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatwright.operators.frames import extend, union_by_name, create_summary_df
from seatwright.plans.plan import Plan
from seatwright.plans.replanning import reconcile_rosters
from seatwright.plans.run import (
    RESULT_TABLES,
    open_validated_network,
    publish_plan,
    publish_table,
    run_plan,
)
from seatwright.session import run_concurrently
from seatwright.sources.releases import ReleaseStore, DataFrameSource
from seatwright.sources.schemas import CELL_KEY
from seatwright.sources.tables import Tables


class SimulatedCrash(Exception):
    """Raised by :class:`FaultInjectingStore` to simulate a crash."""


class FaultInjectingStore(ReleaseStore):
    """A store that writes the first result table and raises :class:`SimulatedCrash` for any other table."""

    def write_table(
        self, release_path: str, table: str, data: DataFrameSource
    ) -> StructType:
        if table != RESULT_TABLES[0]:
            raise SimulatedCrash(table)
        return super().write_table(release_path, table, data)


def simulate_replanning(
    spark: SparkSession, source: str | Tables, location: str
) -> DataFrame:
    """Plan with the configured budget, with one unit below the minimum cost, and with exactly the minimum cost.

    Returns one row per run, with whether it published and the row counts of the stored tables afterwards.
    """
    network = open_validated_network(spark, source)
    network.prepare()
    store = ReleaseStore(spark, location)
    min_cost = network.summary.min_cost
    results = []
    for run_number, budget in enumerate(
        (network.settings.budget, min_cost - 1, min_cost), start=1
    ):
        outcome = publish_plan(Plan(network, budget), store)
        results.append(
            (
                run_number,
                budget,
                outcome.release is not None,
                *_count_stored_rows(store),
            )
        )
    schema = "run INT, budget BIGINT, written BOOLEAN, enrolled_rows BIGINT, applicant_rows BIGINT, class_rows BIGINT"
    return create_summary_df(spark, results, schema)


def _count_stored_rows(store: ReleaseStore) -> list[int]:
    release = store.current()
    if release is None:
        return [0] * len(RESULT_TABLES)
    return run_concurrently(
        store.spark,
        *(lambda table=table: release.read(table).count() for table in RESULT_TABLES),
    )


def simulate_roster_replacement(
    spark: SparkSession, source: str | Tables, location: str
) -> DataFrame:
    """Publish a plan with its rosters, re-plan the current year, attempt an infeasible budget, and replace one table.

    Only the first run requests rosters. Returns the output of
    :func:`~seatwright.plans.replanning.reconcile_rosters` for the stored tables after each ``run``.
    """
    network = open_validated_network(spark, source)
    mid_year_network = network.under(network.settings.replace(otimiza_dentro_do_ano=1))
    run_concurrently(spark, network.prepare, mid_year_network.prepare)
    store = ReleaseStore(spark, location)
    plan = Plan(network)
    runs = [
        lambda: publish_plan(plan, store, keep_rosters=True),
        lambda: publish_plan(Plan(mid_year_network), store),
        lambda: publish_plan(Plan(network, network.summary.min_cost - 1), store),
        lambda: publish_table(plan, RESULT_TABLES[0], store),
    ]
    reconciliation_dfs = []
    for run_number, run in enumerate(runs, start=1):
        run()
        reconciliation_dfs.append(
            reconcile_rosters(store.current()).selectExpr(f"{run_number} AS run", "*")
        )
    return union_by_name(*reconciliation_dfs)


def simulate_restart(
    spark: SparkSession, source: str | Tables, location: str
) -> DataFrame:
    """Publish a minimum-cost plan, crash the next run after its first table, and rerun it from scratch.

    Returns every row of the final result tables, with the school and grade of its class.
    """
    network = open_validated_network(spark, source)
    network.prepare()
    store = ReleaseStore(spark, location)
    publish_plan(Plan(network, network.summary.min_cost), store)
    with suppress(SimulatedCrash):
        publish_plan(Plan(network), FaultInjectingStore(spark, location))
    run_plan(spark, source, location)

    release = store.current()
    if release is None:
        return create_summary_df(
            spark,
            [],
            "table_name STRING, row_id BIGINT, escola_id BIGINT, serie_id BIGINT",
        )
    *seat_tables, class_table = RESULT_TABLES
    result_dfs = {
        table: extend(release.read(table), table_name=f"'{table}'")
        for table in RESULT_TABLES
    }
    seats_df = union_by_name(*(result_dfs[table] for table in seat_tables))
    seats_with_cell_df = seats_df.join(
        result_dfs[class_table].select("turma_id", *CELL_KEY), "turma_id", "left"
    )
    return union_by_name(
        seats_with_cell_df.selectExpr("table_name", "id AS row_id", *CELL_KEY),
        result_dfs[class_table].selectExpr(
            "table_name", "turma_id AS row_id", *CELL_KEY
        ),
    )
