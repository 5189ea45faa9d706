"""Command-line interface: ``python -m seatwright <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from seatwright.errors import InvalidInput
from seatwright.plans.amending import amend_plan
from seatwright.plans.causes import explain_changes
from seatwright.plans.draft import SEAT_TABLES, Draft
from seatwright.plans.history import record_history, get_statuses_as_of
from seatwright.plans.network import Network
from seatwright.plans.plan import Plan
from seatwright.plans.repair import repair_draft
from seatwright.plans.replanning import (
    get_releases_around_latest_run,
    get_latest_changes,
)
from seatwright.plans.rollover import roll_over
from seatwright.plans.run import open_validated_network, run_plan
from seatwright.queries import (
    allocation,
    budget,
    classes,
    drafts,
    inputs,
    people,
    predictions,
    reports,
    rosters,
)
from seatwright.queries.outputs import RESULTS_KEY
from seatwright.session import build_session
from seatwright.sources.exports import ingest_export, read_export
from seatwright.sources.releases import ReleaseStore
from seatwright.sources.schemas import SCHEMAS
from seatwright.sources.sqlite import sqlite_tables
from seatwright.sources.tables import Tables
from seatwright.streaming.demand import LiveDemand, OversubscriptionAlerts
from seatwright.streaming.draft import DraftLoad, union_seat_streams
from seatwright.streaming.forms import (
    ApplicationUpsert,
    DailySignups,
    ResubmissionBursts,
)
from seatwright.streaming.job import read_stream

log = logging.getLogger("seatwright")

OK, REJECTED, BAD_INPUT = 0, 1, 2

SOURCES: dict[str, Callable[[SparkSession, str], Tables]] = {
    "parquet": Tables.in_folder,
    "orc": lambda spark, folder: Tables.in_folder(spark, folder, "orc"),
    "csv": lambda spark, folder: Tables.opened_by(
        spark, lambda name: read_export(spark, f"{folder}/{name}.csv", name)
    ),
    "catalog": Tables.in_catalog,
    "sqlite": sqlite_tables,
}

STREAM_JOBS = {
    "applications": lambda tables, location: ApplicationUpsert(tables.spark, location),
    "demand": lambda tables, location: LiveDemand(Network(tables), location),
    "daily-signups": lambda tables, location: DailySignups(tables["escola"], location),
    "alerts": lambda tables, location: OversubscriptionAlerts(
        Network(tables), location
    ),
    "bursts": lambda tables, location: ResubmissionBursts(tables.spark, location),
    "draft-load": lambda tables, location: DraftLoad(Network(tables), location),
}

QUERIES = {
    name: function
    for module in (
        allocation,
        budget,
        classes,
        drafts,
        inputs,
        people,
        predictions,
        reports,
        rosters,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    return SOURCES[args.format](spark, args.source)


def _open_network(spark: SparkSession, args: argparse.Namespace) -> Network:
    return Network.open(spark, _tables(spark, args), **dict(args.set))


def _plan(spark: SparkSession, args: argparse.Namespace) -> int:
    """Select the classes to open, allocate seats, and publish the result tables."""
    store = ReleaseStore(spark, args.output)
    keep_rosters = args.rosters or bool(args.database)
    if args.database:
        store.follow_in(args.database)
    tables = _tables(spark, args)
    overrides = dict(args.set)
    outcome = run_plan(
        spark,
        tables,
        store,
        overrides,
        args.funding_percent,
        args.tolerance,
        keep_rosters,
    )
    if outcome.release is None:
        outcome.plan.feasibility().filter("status <> 'ok'").show()
        return REJECTED
    outcome.release.read("indicadores").show(vertical=True)
    return OK


def _amend(spark: SparkSession, args: argparse.Namespace) -> int:
    """Update the published plan for new inputs or settings, preserving class assignments where possible."""
    moves_df = amend_plan(spark, _tables(spark, args), args.output, dict(args.set))
    if moves_df is None:
        return REJECTED
    _show_or_save(moves_df, args.save)
    return OK


def _changes(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the students whose grade or seat status changed in the latest planning run."""
    store = ReleaseStore(spark, args.location)
    _show_or_save(
        (
            explain_changes(*get_releases_around_latest_run(store))
            if args.causes
            else get_latest_changes(store)
        ),
        args.save,
    )
    return OK


def _history(spark: SparkSession, args: argparse.Namespace) -> int:
    """Record and list each student's status history across all planning runs."""
    history_df = record_history(ReleaseStore(spark, args.location))
    _show_or_save(
        (
            history_df
            if args.release is None
            else get_statuses_as_of(history_df, args.release)
        ),
        args.save,
    )
    return OK


def _rollover(spark: SparkSession, args: argparse.Namespace) -> int:
    """Generate next year's input tables from this year's plan."""
    plan = Plan(open_validated_network(spark, _tables(spark, args), dict(args.set)))
    if not plan.feasible:
        log.warning("nothing to carry over: %s", "; ".join(plan.obstacles))
        return REJECTED
    log.info(
        "next year's inputs are in %s",
        roll_over(plan, ReleaseStore(spark, args.output)).path,
    )
    return OK


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate the draft plan against all rules and publish the violations."""
    report_df = Draft(_open_network(spark, args)).audit(
        ReleaseStore(spark, args.output)
    )
    report_df.show()
    return OK if report_df.first().plan_valid else REJECTED


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Assign the draft plan's vacant seats to waitlisted applicants and publish the updated seat list."""
    added_df = Draft(_open_network(spark, args)).backfill(
        ReleaseStore(spark, args.output)
    )
    log.info("seated %d applicants", added_df.count())
    return OK


def _repair(spark: SparkSession, args: argparse.Namespace) -> int:
    """Repair the draft plan and publish its three tables with a change log."""
    repaired = repair_draft(_open_network(spark, args))
    if repaired is None:
        return REJECTED
    release = ReleaseStore(spark, args.output).publish(
        {**repaired.tables(), "changes": repaired.changes}
    )
    release.read("changes").groupBy("kind", "action").count().orderBy(
        "kind", "action"
    ).show()
    return OK


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a CSV export into a typed table."""
    log.info(
        "loaded %d rows",
        ingest_export(
            args.export, args.table, ReleaseStore(spark, args.output)
        ).count(),
    )
    return OK


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Start or resume a streaming job on the Parquet files that land in LANDING/<table>."""
    job = STREAM_JOBS[args.job](_tables(spark, args), args.output)
    if isinstance(job, DraftLoad):
        stream_df = union_seat_streams(
            *(
                read_stream(spark, f"{args.landing}/{table}", table)
                for table in SEAT_TABLES.values()
            )
        )
    else:
        stream_df = read_stream(
            spark, f"{args.landing}/formulario_inscricao", "formulario_inscricao"
        )
    if args.every:
        job.start(stream_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream_df)
    job.result().show()
    return OK


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a predefined query on a directory of Parquet tables."""
    query = QUERIES[args.name]
    if "output" in inspect.signature(query).parameters:
        results_dir = spark.conf.get(
            RESULTS_KEY, f"{spark.conf.get('spark.sql.warehouse.dir')}/seatwright"
        )
        spark.conf.set(RESULTS_KEY, results_dir)
        log.info("publishing under %s", args.output or results_dir)
        result_df = query(spark, args.source, output=args.output)
    elif args.output:
        raise InvalidInput(f"{args.name} publishes no tables; use --save for its rows")
    else:
        result_df = query(spark, args.source)
    _show_or_save(result_df, args.save)
    return OK


def _show_or_save(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


def _setting(text: str) -> tuple[str, int]:
    key, _, value = text.partition("=")
    return key, int(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seatwright", description="Enrolment planning and seat allocation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=list(parents),
        )
        subparser.set_defaults(run=handler)
        return subparser

    job_options = argparse.ArgumentParser(add_help=False)
    job_options.add_argument(
        "source", help="folder, catalog database or SQLite file with the input tables"
    )
    job_options.add_argument("output", help="location of the published tables")
    job_options.add_argument("--format", choices=SOURCES, default="parquet")
    settings_options = argparse.ArgumentParser(add_help=False)
    settings_options.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=N",
        help="new setting",
    )
    save_options = argparse.ArgumentParser(add_help=False)
    save_options.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all rows as Parquet instead of showing the first",
    )

    plan = add_command("plan", _plan, job_options, settings_options)
    plan.add_argument(
        "--funding-percent",
        type=int,
        help="fund this share of what the applicants could use",
    )
    plan.add_argument(
        "--tolerance",
        type=float,
        default=0.0,
        help="accept a plan proven this close to the best",
    )
    plan.add_argument(
        "--rosters",
        action="store_true",
        help="keep both rosters beside the results from now on",
    )
    plan.add_argument(
        "--database",
        help="keep views of the results and rosters in this catalog database from now on",
    )
    add_command("amend", _amend, job_options, settings_options, save_options)
    changes = add_command("changes", _changes, save_options)
    changes.add_argument("location", help="where plans with rosters were published")
    changes.add_argument(
        "--causes", action="store_true", help="also say what brought each change about"
    )
    history = add_command("history", _history, save_options)
    history.add_argument("location", help="where plans with rosters were published")
    history.add_argument(
        "--release", type=int, help="list only how things stood at this release"
    )
    add_command("rollover", _rollover, job_options, settings_options)
    add_command("audit", _audit, job_options, settings_options)
    add_command("backfill", _backfill, job_options, settings_options)
    add_command("repair", _repair, job_options, settings_options)

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("export")
    ingest.add_argument("output")
    ingest.add_argument("--table", choices=SCHEMAS, default="formulario_inscricao")

    stream = add_command("stream", _stream, job_options)
    stream.add_argument("--job", choices=STREAM_JOBS, required=True)
    stream.add_argument("--landing", required=True)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '1 minute'"
    )

    query = add_command("query", _query, save_options)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help=", ".join(sorted(QUERIES))
    )
    query.add_argument("source")
    query.add_argument(
        "--output",
        metavar="LOCATION",
        help=f"where to publish tables; by default under {RESULTS_KEY}",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 for an infeasible or invalid plan, 2 for invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(), args)
    except InvalidInput as error:
        log.error("%s", error)
        return BAD_INPUT
