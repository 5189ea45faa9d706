"""Run the planning pipeline: read seven input tables and publish a consistent set of result tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seatwright.operators import quality, seating
from seatwright.operators.options import OPTION_COLUMNS
from seatwright.plans.network import ROSTER_VIEWS, Network
from seatwright.plans.plan import Plan
from seatwright.session import run_concurrently
from seatwright.sources.releases import Release, ReleaseStore, DataFrameSource
from seatwright.sources.schemas import CELL_KEY, PLANNING_TABLES
from seatwright.sources.tables import Tables

log = logging.getLogger(__name__)

RESULT_TABLES = ("sol_alunos", "sol_priorizacao_formulario", "sol_turmas")
ALLOCATION_COLUMNS = [*CELL_KEY, "enrolled", *OPTION_COLUMNS]


@dataclass(frozen=True)
class Outcome:
    """The result of a planning run. ``release`` holds the published tables, or is None if the plan was infeasible."""

    plan: Plan
    release: Release | None = None

    @property
    def status(self) -> str:
        """``optimal`` if proven optimal, ``feasible`` if within the tolerance, otherwise ``infeasible``."""
        if self.release is None:
            return "infeasible"
        return "feasible" if self.plan.gap else "optimal"

    def allocation(self) -> DataFrame:
        """Return the published allocation for each school and grade; empty if the plan was infeasible."""
        return (
            self.release.read("allocation")
            if self.release
            else self.plan.choices.selectExpr(*ALLOCATION_COLUMNS)
        )


def run_plan(
    spark: SparkSession,
    source: str | Tables | Network,
    output: str | ReleaseStore,
    overrides: Mapping[str, int] | None = None,
    funding_percent: int | None = None,
    tolerance: float = 0.0,
    keep_rosters: bool = False,
) -> Outcome:
    """Plan the network in ``source`` and publish the results to ``output``.

    ``overrides`` replaces stored settings for this run. ``funding_percent`` sets the budget to the cost of the
    continuing students plus that percentage of the additional cost of full funding. ``keep_rosters`` also
    persists both rosters beyond the session; later runs to the same location then overwrite them automatically.
    Invalid schemas, settings or ids raise :class:`~seatwright.errors.InvalidInput` before anything is published.

    ``source`` may be the network from an earlier run on the same inputs. Its materialized stages are then reused
    where the settings allow, so its scratch scope must still be open.
    """
    network = open_validated_network(spark, source, overrides)
    budget = (
        None if funding_percent is None else network.funding.budget_at(funding_percent)
    )
    store = output if isinstance(output, ReleaseStore) else ReleaseStore(spark, output)
    return publish_plan(Plan(network, budget, tolerance), store, keep_rosters)


def open_validated_network(
    spark: SparkSession,
    source: str | Tables | Network,
    overrides: Mapping[str, int] | None = None,
) -> Network:
    """Open a network, validating all nine settings and the schemas and id uniqueness of its seven tables."""
    if isinstance(source, Network):
        return source.under(
            open_validated_network(spark, source.tables, overrides).settings
        )
    tables = source if isinstance(source, Tables) else Tables.in_folder(spark, source)
    _, network, _ = run_concurrently(
        spark,
        lambda: tables.check_schemas(*PLANNING_TABLES),
        lambda: Network.open(spark, tables, **(overrides or {})),
        lambda: quality.require_unique_ids(tables, PLANNING_TABLES),
    )
    network.settings.require()
    return network


def publish_plan(
    plan: Plan, store: ReleaseStore, keep_rosters: bool = False
) -> Outcome:
    """Overwrite the results and any rosters in ``store``, and the session's temp views, from a single feasible plan.

    An infeasible plan leaves earlier results and their rosters unchanged, and writes per-cell diagnostics under
    ``infeasible``. If rosters are kept, they go to ``store`` when it has no results, and with the diagnostics otherwise.
    """
    network = plan.network
    existing_tables = store.tables()
    network.prepare()
    result_tables = _get_plan_tables(plan)
    roster_tables = (
        get_roster_tables(network)
        if keep_rosters or existing_tables.intersection(ROSTER_VIEWS)
        else {}
    )
    if not plan.feasible:
        if roster_tables and existing_tables.isdisjoint(result_tables):
            register_temp_views(store.publish(roster_tables))
            roster_tables = {}
        diagnostics_store = ReleaseStore(network.spark, f"{store.location}/infeasible")
        diagnostics_release = diagnostics_store.publish(
            {"feasibility": plan.feasibility(), **roster_tables}
        )
        log.warning(
            "no plan published: %s; see %s",
            "; ".join(plan.obstacles),
            diagnostics_release.path,
        )
        return Outcome(plan)

    release = store.publish(result_tables | roster_tables)
    register_temp_views(release)
    if not roster_tables:
        network.publish_roster_views()
    outcome = Outcome(plan, release)
    log.info(
        "published %s: objective %.4f, %s", release.path, plan.objective, outcome.status
    )
    return outcome


def publish_table(plan: Plan, table_name: str, store: ReleaseStore) -> DataFrame:
    """Overwrite one plan table and return its rows. An infeasible plan returns no rows and writes nothing.

    Class ids are valid only within one plan, and seat assignments only with the rosters they were derived from, so
    every other plan table and roster in ``store`` is overwritten too.
    """
    table_builders = _get_plan_tables(plan) | get_roster_tables(plan.network)
    if not plan.feasible:
        return table_builders[table_name]()
    tables_to_publish = {table_name, *store.tables()}
    release = store.publish(
        {
            name: builder
            for name, builder in table_builders.items()
            if name in tables_to_publish
        }
    )
    register_temp_views(release)
    return release.read(table_name)


def get_roster_tables(network: Network) -> dict[str, DataFrameSource]:
    return dict(zip(ROSTER_VIEWS, (network.enrolled_roster, network.applicant_roster)))


def _get_plan_tables(plan: Plan) -> dict[str, DataFrameSource]:
    return {
        "sol_alunos": plan.placed_enrolled,
        "sol_priorizacao_formulario": plan.admitted_applicants,
        "sol_turmas": plan.opened_classes,
        "indicadores": lambda: seating.compute_kpis(
            plan.stored_choices, plan.network.settings
        ),
        "allocation": lambda: plan.stored_choices.selectExpr(*ALLOCATION_COLUMNS),
        "quarantine": plan.network.quarantine,
        "report": plan.report,
    }


def register_temp_views(release: Release) -> None:
    for table_name in {*ROSTER_VIEWS, *RESULT_TABLES, "indicadores"}.intersection(
        release.tables()
    ):
        release.read(table_name).createOrReplaceTempView(table_name)
