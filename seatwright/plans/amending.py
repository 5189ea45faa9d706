"""Amend a published plan for new inputs or settings, after families have been notified of their classes.

A new planning run finds the best plan, but renumbers the classes and may revoke any applicant's seat. An amendment
starts from the published seats instead:

1. The seats are repaired like a hand-edited draft. Students who left are removed, and others move only where a rule
   or the budget requires it.
2. Free seats go to each cell's waiting applicants in sign-up order, without opening new classes. If the budget does
   not cover them all, the applicants who add the most to the score take priority.
3. Results and rosters are replaced together. Classes keep their id, name and ``aprova``, and admitted applicants keep
   their ``status_id``. A class that had to be added for enrolled students has no name yet.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from seatwright.errors import InvalidInput
from seatwright.functions.scoring import Weights, plan_cost
from seatwright.operators import rosters, seating
from seatwright.operators.backfill import fill_free_seats
from seatwright.operators.classes import STAFFING_COLUMNS
from seatwright.operators.frames import (
    aggregate,
    extend,
    union_by_name,
    create_summary_df,
    sum_measures,
)
from seatwright.operators.sequences import with_running_totals
from seatwright.plans.network import Network
from seatwright.plans.plan import CLASS_COLUMNS, REPORT_SCHEMA, SEAT_COLUMNS
from seatwright.plans.repair import repair_draft
from seatwright.plans.run import (
    ALLOCATION_COLUMNS,
    RESULT_TABLES,
    register_temp_views,
    open_validated_network,
    get_roster_tables,
)
from seatwright.sources.releases import Release, ReleaseStore
from seatwright.sources.schemas import APPLICANT, CELL_KEY, ENROLLED
from seatwright.sources.scratch import materialize, scratch_scope
from seatwright.sources.tables import Tables

MOVE_SCHEMA = "cod STRING, turma_before BIGINT, turma_after BIGINT, action STRING"

_SEAT_COLUMNS = ["kind", "id", *CELL_KEY, "turma_id"]
_ENROLLED_SEATS, _APPLICANT_SEATS, _CLASSES = RESULT_TABLES


def amend_plan(
    spark: SparkSession,
    source: str | Tables,
    location: str,
    overrides: Mapping[str, int] | None = None,
) -> DataFrame | None:
    """Amend the plan at ``location`` for the network in ``source``, publish it, and return its :func:`diff_seats`.

    The rosters are always published with the plan. If the enrolled students cannot all be seated, the previous plan
    remains current and None is returned.
    """
    store = ReleaseStore(spark, location)
    if not store.tables().issuperset(RESULT_TABLES):
        raise InvalidInput(f"{store.location} holds no plan to amend")
    old_release = store.current()
    with scratch_scope(spark):
        validated_network = open_validated_network(spark, source, overrides)
        network = Network(
            validated_network.tables.replace(**_release_to_draft(old_release)),
            validated_network.settings,
        )
        repaired = repair_draft(network)
        if repaired is None:
            return None
        retained_seats_df = materialize(
            rosters.union_rosters(
                repaired.enrolled_seats, repaired.applicant_seats
            ).select(_SEAT_COLUMNS),
            "kept-seats",
        )
        weights = network.roster_weights()
        seats_df = union_by_name(
            retained_seats_df,
            _select_additional_admissions(network, retained_seats_df, weights),
        )
        new_release = store.publish(
            _build_result_tables(network, seats_df, weights, old_release)
            | get_roster_tables(network)
        )
    register_temp_views(new_release)
    return diff_seats(old_release, new_release)


def diff_seats(old_release: Release, new_release: Release) -> DataFrame:
    """Return each ``cod`` that was ``added`` to a class, ``removed`` from one or ``moved`` to a different class id."""

    def read_seats(release: Release, suffix: str) -> DataFrame:
        seat_dfs = (
            release.read(table).select("id", "turma_id")
            for table in (_ENROLLED_SEATS, _APPLICANT_SEATS)
        )
        return rosters.union_rosters(*seat_dfs).selectExpr(
            "cod", f"turma_id AS turma_{suffix}"
        )

    joined_df = read_seats(old_release, "before").join(
        read_seats(new_release, "after"), "cod", "full"
    )
    action_sql = "CASE WHEN turma_before IS NULL THEN 'added' WHEN turma_after IS NULL THEN 'removed' ELSE 'moved' END"
    return extend(
        joined_df.filter("NOT turma_before <=> turma_after"), action=action_sql
    )


def _release_to_draft(release: Release) -> dict[str, DataFrame]:
    return {
        "rascunho_turma": release.read(_CLASSES).selectExpr(
            "turma_id", "nome", *CELL_KEY, "1 AS aberta"
        ),
        "rascunho_aluno": release.read(_ENROLLED_SEATS).select("id", "turma_id"),
        "rascunho_formulario": release.read(_APPLICANT_SEATS).select("id", "turma_id"),
    }


def _select_additional_admissions(
    network: Network, retained_seats_df: DataFrame, weights: Weights
) -> DataFrame:
    settings = network.settings
    vacancies_df = materialize(
        aggregate(
            retained_seats_df,
            ["turma_id", *CELL_KEY],
            free=f"{settings.class_size} - count(*)",
        ),
        "loads",
    )
    cost_sql = plan_cost(settings, f"{settings.class_size} - free", "1")
    current_cost, num_free_seats = aggregate(
        extend(vacancies_df, cost=cost_sql), [], **sum_measures("cost", "free")
    ).first()
    waiting_df = network.applicants.join(
        retained_seats_df.filter(f"kind = '{APPLICANT}'"), "id", "left_anti"
    )
    offers_df = extend(
        fill_free_seats(waiting_df, vacancies_df, settings.class_size),
        kind=f"'{APPLICANT}'",
    )
    if current_cost + num_free_seats * settings.student_cost > settings.budget:
        ranked_df = materialize(
            offers_df.join(network.ranked_applicants.select("id", "signup_rank"), "id"),
            "offers",
        )
        # Scores never increase along a cell's queue, so taking the top N offers never leaves a gap in a queue.
        priority_order = [
            f"-signup_rank * greatest({weights.per_rank}, 0)",
            "place",
            "id",
        ]
        max_admissions = (settings.budget - current_cost) // settings.student_cost
        offers_df = with_running_totals(
            ranked_df, [], priority_order, {"turn": "1"}
        ).filter(f"turn <= {max_admissions}")
    return offers_df.select(_SEAT_COLUMNS)


def _build_result_tables(
    network: Network, seats_df: DataFrame, weights: Weights, old_release: Release
) -> dict[str, DataFrame]:
    """Build all output tables of a planning run. The report has no bound, as amendments do not optimize the score."""
    settings = network.settings
    records = network.records
    students_df = rosters.union_rosters(
        network.enrolled, network.ranked_applicants
    ).join(seats_df.drop(*CELL_KEY), ["kind", "id"], "left")
    students_df = materialize(
        students_df.select(*_SEAT_COLUMNS, "has_cpf", "signup_rank"),
        "students",
        compact=True,
    )
    seated_df = students_df.filter("turma_id IS NOT NULL")
    allocation_df = materialize(
        _build_allocation(students_df, network, weights), "allocation"
    )
    score = int(aggregate(allocation_df, [], **sum_measures("score")).first()[0])

    enrolled_df = rosters.with_details(
        seated_df.filter(f"kind = '{ENROLLED}'"), records.students
    )
    statuses_df = old_release.read(_APPLICANT_SEATS).select("id", "status_id")
    admitted_df = seated_df.filter(f"kind = '{APPLICANT}'").join(
        statuses_df, "id", "left"
    )
    admitted_df = rosters.with_details(admitted_df, records.forms)
    classes_df = aggregate(
        seated_df, ["turma_id", *CELL_KEY], qtd_alunos="count_if(has_cpf)"
    )
    classes_df = classes_df.join(
        old_release.read(_CLASSES).select("turma_id", "nome", "aprova"),
        "turma_id",
        "left",
    )
    report_row = (
        settings.budget,
        Decimal(score),
        None,
        weights.objective(score),
        False,
    )
    return {
        _ENROLLED_SEATS: enrolled_df.select(SEAT_COLUMNS),
        _APPLICANT_SEATS: admitted_df.select(*SEAT_COLUMNS, "status_id"),
        _CLASSES: extend(
            classes_df, **{key: f"{settings[key]}L" for key in STAFFING_COLUMNS}
        ).select(CLASS_COLUMNS),
        "indicadores": seating.compute_kpis(allocation_df, settings),
        "allocation": allocation_df,
        "quarantine": network.quarantine(),
        "report": create_summary_df(network.spark, [report_row], REPORT_SCHEMA),
    }


def _build_allocation(
    students_df: DataFrame, network: Network, weights: Weights
) -> DataFrame:
    is_admitted = f"kind = '{APPLICANT}' AND turma_id IS NOT NULL"
    cells_df = aggregate(
        students_df,
        CELL_KEY,
        enrolled=f"count_if(kind = '{ENROLLED}')",
        admitted=f"count_if({is_admitted})",
        classes="count(DISTINCT turma_id)",
        rank_total=f"sum(IF({is_admitted}, signup_rank, 0))",
    )
    empty_seats_sql = f"classes * {network.settings.class_size} - enrolled - admitted"
    return extend(
        cells_df,
        cost=plan_cost(network.settings, "enrolled + admitted", "classes"),
        score=weights.score("enrolled", "rank_total", empty_seats_sql),
    ).select(ALLOCATION_COLUMNS)
