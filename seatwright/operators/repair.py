"""Repair steps for a draft plan. Each step preserves existing assignments unless they violate a constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwright.functions.scoring import ceil_div
from seatwright.operators.frames import (
    aggregate,
    extend,
    union_by_name,
    create_summary_df,
    sum_measures,
)
from seatwright.operators.joins import lookup
from seatwright.operators.priority import QUEUE_ORDER
from seatwright.operators.sequences import with_running_totals
from seatwright.settings import Settings
from seatwright.sources.schemas import APPLICANT, BLOCK_KEY, CELL_KEY, ENROLLED
from seatwright.sources.scratch import materialize


def select_preferred_classes(eligible: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each block to the class that already seats the most of its students (``votes``), or null if none does."""
    votes = aggregate(
        eligible.filter(f"kind = '{ENROLLED}'"),
        [*BLOCK_KEY, "turma_id", "is_open"],
        votes="count(*)",
    )
    best_class_sql = "max_by(turma_id, struct(votes, is_open, ~turma_id))"
    return blocks.join(
        aggregate(votes, BLOCK_KEY, turma_id=best_class_sql, votes="max(votes)"),
        BLOCK_KEY,
        "left",
    )


def select_preferred_seats(eligible: DataFrame) -> DataFrame:
    """Deduplicate to one seat per seated applicant, preferring open classes and then the least crowded."""
    loads = materialize(eligible.groupBy("turma_id").count(), "draft-loads")
    seats = lookup(
        eligible.filter(f"kind = '{APPLICANT}'"),
        loads,
        ["turma_id"],
        counted_by="count",
    )
    best_class_sql = "min_by(turma_id, struct(NOT is_open, count, turma_id))"
    return aggregate(
        seats, ["id", *CELL_KEY, "data_inscricao"], turma_id=best_class_sql
    )


def retain_blocks_within_capacity(preferred: DataFrame, class_size: int) -> DataFrame:
    """Keep blocks in their preferred class up to capacity, most ``votes`` first; the rest get a null ``turma_id``.

    ``staying`` is the number of a block's students who keep their seat if the block keeps its class.
    """
    assigned = preferred.filter("turma_id IS NOT NULL")
    with_load = with_running_totals(
        assigned, ["turma_id"], ["-votes", "size", "cluster"], {"load": "size"}
    )
    return union_by_name(
        with_load.selectExpr(
            *BLOCK_KEY,
            "size",
            f"IF(load <= {class_size}L, turma_id, NULL) AS turma_id",
            "votes AS staying",
        ),
        preferred.filter("turma_id IS NULL").selectExpr(*BLOCK_KEY, "size"),
    )


def compute_free_seats(
    classes: DataFrame,
    block_assignments: DataFrame,
    applicant_seats: DataFrame,
    class_size: int,
) -> DataFrame:
    """Count ``enrolled`` students, ``applicants`` and ``free`` seats for every class that is open or in use."""
    entries = union_by_name(
        classes.filter("aberta = 1").selectExpr("turma_id", *CELL_KEY),
        block_assignments.filter("turma_id IS NOT NULL").selectExpr(
            "turma_id", *CELL_KEY, "size AS enrolled"
        ),
        applicant_seats.selectExpr("turma_id", *CELL_KEY, "1L AS applicants"),
    )
    loads = aggregate(
        entries, ["turma_id", *CELL_KEY], **sum_measures("enrolled", "applicants")
    )
    return extend(loads, free=f"{class_size}L - enrolled - applicants")


def retain_applicants_within_capacity(
    preferred: DataFrame, block_assignments: DataFrame, class_size: int
) -> DataFrame:
    """Keep the earliest applicants in each class, up to the capacity left by its blocks."""
    queued = with_running_totals(
        preferred, ["turma_id"], QUEUE_ORDER, {"place": "1"}
    ).filter(f"place <= {class_size}L")
    with_enrolled = queued.join(
        aggregate(block_assignments, ["turma_id"], enrolled="sum(size)"),
        "turma_id",
        "left",
    )
    return with_enrolled.filter(
        f"place + coalesce(enrolled, 0) <= {class_size}L"
    ).selectExpr("id", *CELL_KEY, "turma_id")


def select_budget_cuts(
    loads: DataFrame, applicant_seats: DataFrame, deficit: int, settings: Settings
) -> DataFrame:
    """Select the fewest class closures (rows with a null ``id``) and applicant removals that cover ``deficit``.

    Only classes without continuing students can close. A closure counts as one change plus one per applicant, so the
    emptiest classes close first. Every number of closures is evaluated with the removals needed to cover the remaining
    deficit, and ties go to the option that unseats the fewest applicants. The latest sign-ups are removed first, so
    ``applicant_seats`` must include ``signup_rank``.
    """
    closable = loads.filter("enrolled = 0")
    closable = with_running_totals(
        closable,
        [],
        ["applicants", "turma_id"],
        {"closed": "1", "emptied": "applicants"},
    )
    closable = materialize(closable, "closable")
    seats = materialize(applicant_seats, "ranked-seats")

    shortfall = f"greatest({deficit}L - closed * {settings.class_cost}L, 0)"
    removals_needed = (
        ceil_div(shortfall, f"{settings.student_cost}L")
        if settings.student_cost
        else f"IF({shortfall} = 0, 0, NULL)"
    )
    options = union_by_name(
        create_summary_df(
            loads.sparkSession, [(0, 0)], "closed BIGINT, emptied BIGINT"
        ),
        closable,
    )
    options = extend(
        options.filter(f"{removals_needed} <= {seats.count()}"),
        unseated=f"greatest(emptied, {removals_needed})",
    )
    (best,) = options.selectExpr(
        "min(struct(closed + unseated, unseated, closed, emptied))"
    ).first()

    closures = closable.filter(f"closed <= {best.closed}").select("turma_id")
    remaining_seats = seats.join(closures, "turma_id", "left_anti")
    latest_first = with_running_totals(
        remaining_seats, [], ["signup_rank", "~id"], {"place": "1"}, stored=False
    )
    return union_by_name(
        closures,
        latest_first.filter(f"place <= {best.unseated - best.emptied}").select(
            "turma_id", "id"
        ),
    )
