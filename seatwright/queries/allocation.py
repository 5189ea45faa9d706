"""Queries that run the planner and publish its results. An infeasible plan returns no rows and publishes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwright.functions.scoring import SCORE_TYPE
from seatwright.operators import rosters, seating
from seatwright.operators.frames import union_by_name, create_summary_df
from seatwright.plans import drills, history, replanning, rollover
from seatwright.plans.network import Network
from seatwright.plans.plan import Plan
from seatwright.plans.run import (
    RESULT_TABLES,
    open_validated_network,
    publish_table,
    run_plan,
)
from seatwright.queries.budget import TIGHT_BUDGET_PERCENT
from seatwright.queries.outputs import get_empty_location, get_output_store
from seatwright.sources.releases import ReleaseStore
from seatwright.sources.schemas import CELL_KEY
from seatwright.sources.scratch import scratch_scope


def _run_allocation(
    spark: SparkSession, data_dir: str, output: str | None, **overrides: int
) -> DataFrame:
    return run_plan(
        spark, data_dir, get_output_store(spark, output, "plan"), overrides
    ).allocation()


def _replace_table(
    spark: SparkSession, data_dir: str, output: str | None, table: str
) -> DataFrame:
    return publish_table(
        Plan(open_validated_network(spark, data_dir)),
        table,
        get_output_store(spark, output, "plan"),
    )


def allocation_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full plan, publish its result tables, and return the allocation per school and grade."""
    return _run_allocation(spark, data_dir, output)


def allocation_plan_same_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full plan for the current year, without grade promotion."""
    return _run_allocation(spark, data_dir, output, otimiza_dentro_do_ano=1)


def allocation_plan_no_new_classes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full plan with candidate classes sized for enrolled students only."""
    return _run_allocation(spark, data_dir, output, possibilita_abertura_novas_turmas=0)


def allocation_plan_tight_budget(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full plan with applicant funding at 50%, and return its totals."""
    result = run_plan(
        spark,
        data_dir,
        get_output_store(spark, output, "plan"),
        funding_percent=TIGHT_BUDGET_PERCENT,
    )
    total_columns = [
        "qtd_alunos_matriculados",
        "qtd_alunos_formulario",
        "qtd_turmas_abertas",
        "custo_total",
    ]
    if result.release is None:
        totals_ddl = ", ".join(f"{name} BIGINT" for name in total_columns)
        return create_summary_df(
            spark,
            [],
            f"budget BIGINT, score {SCORE_TYPE}, objective DOUBLE, {totals_ddl}",
        )
    return result.release.read("indicadores").selectExpr(
        f"{result.plan.budget}L AS budget",
        f"CAST({result.plan.score} AS {SCORE_TYPE}) AS score",
        f"DOUBLE('{result.plan.objective!r}') AS objective",
        *total_columns,
    )


def write_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full plan and count the rows and distinct classes in each published result table."""
    release = run_plan(spark, data_dir, get_output_store(spark, output, "plan")).release
    if release is None:
        return create_summary_df(
            spark, [], "table_name STRING, row_count BIGINT, classes BIGINT"
        )
    count_exprs = ["count(*) AS row_count", "count(DISTINCT turma_id) AS classes"]
    return union_by_name(
        *(
            release.read(table).selectExpr(f"'{table}' AS table_name", *count_exprs)
            for table in RESULT_TABLES
        )
    )


def placed_enrolled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``sol_alunos``: each continuing student's assigned class, with contact details."""
    return _replace_table(spark, data_dir, output, "sol_alunos")


def admitted_applicants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``sol_priorizacao_formulario``: the applicants who get a seat, with contact details."""
    return _replace_table(spark, data_dir, output, "sol_priorizacao_formulario")


def opened_classes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``sol_turmas``: the opened classes, with names, headcounts and staffing."""
    return _replace_table(spark, data_dir, output, "sol_turmas")


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``indicadores`` temp view: students seated, classes opened, vacancies and costs."""
    plan = Plan(Network.open(spark, data_dir))
    kpis_df = seating.compute_kpis(plan.choices, plan.network.settings)
    if plan.feasible:
        kpis_df.createOrReplaceTempView("indicadores")
    return plan.if_feasible(kpis_df)


def assign_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign students to classes, keeping cohorts together and filling the remaining seats with admitted applicants."""
    plan = Plan(Network.open(spark, data_dir))
    return rosters.union_rosters(*plan.seat_lists()).selectExpr(
        "cod", *CELL_KEY, "cluster", "turma_id"
    )


def class_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each candidate class as open or closed."""
    return Plan(Network.open(spark, data_dir)).class_opening()


def class_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opened class's seat count and its published headcount, which excludes students without a CPF."""
    return Plan(Network.open(spark, data_dir)).head_counts().drop("salas", "slot")


def plan_rerun_overwrite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate reruns into one location: successful runs leave no stale rows, and a failed run loses no data."""
    return drills.simulate_replanning(
        spark, data_dir, get_empty_location(spark, output, "replanning")
    )


def plan_restart_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a restart after an interrupted publish, and return the final stored state."""
    return drills.simulate_restart(
        spark, data_dir, get_empty_location(spark, output, "restart")
    )


def lasting_roster_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish both rosters with the plan, then query each student's seat status from a new session."""
    location = get_empty_location(spark, output, "plan")
    with scratch_scope(spark):
        run_plan(spark, data_dir, location, keep_rosters=True)

    reader_session = spark.newSession()
    release = ReleaseStore(reader_session, location).current()
    release.expose()
    return replanning.get_seat_statuses(reader_session.table, release.tables())


def budget_cut_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the plan, replan with applicant funding at 50%, and return the seat status changes."""
    location = get_empty_location(spark, output, "plan")
    with scratch_scope(spark):
        network = run_plan(spark, data_dir, location, keep_rosters=True).plan.network
        return replanning.replan(
            spark, network, location, funding_percent=TIGHT_BUDGET_PERCENT
        )


def roster_rerun_agreement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate each rerun scenario on persisted rosters, and return roster-to-seat reconciliation counts per run."""
    return drills.simulate_roster_replacement(
        spark, data_dir, get_empty_location(spark, output, "rosters")
    )


def seat_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Plan without new classes, with them, then mid-year, and return each student's status history (SCD Type 2)."""
    store = ReleaseStore(spark, get_empty_location(spark, output, "plan"))
    source: str | Network = data_dir
    with scratch_scope(spark):
        for overrides in (
            {"possibilita_abertura_novas_turmas": 0},
            {},
            {"otimiza_dentro_do_ano": 1},
        ):
            source = run_plan(
                spark, source, store, overrides, keep_rosters=True
            ).plan.network
    return history.record_history(store)


def year_rollover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish next year's inputs from this year's plan, and return the carried-over students, forms and classes."""
    plan = Plan(open_validated_network(spark, data_dir))
    if not plan.feasible:
        return create_summary_df(spark, [], rollover.CARRYOVER_SCHEMA)
    return rollover.get_carryover_rows(
        rollover.roll_over(plan, get_output_store(spark, output, "next-year"))
    )
