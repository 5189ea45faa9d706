"""Assign free seats to waitlisted applicants in sign-up order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwright.operators.frames import extend
from seatwright.operators.priority import QUEUE_ORDER
from seatwright.operators.sequences import with_running_totals
from seatwright.session import run_concurrently
from seatwright.sources.schemas import CELL_KEY
from seatwright.sources.scratch import materialize


def fill_free_seats(
    waitlist: DataFrame, classes: DataFrame, class_size: int
) -> DataFrame:
    """Assign each cell's earliest applicants on the ``waitlist`` to the ``free`` seats in its ``classes``.

    Applicants and seats are numbered within each cell, and the n-th applicant gets the n-th seat. The range
    join is binned into bands of ``class_size`` positions. A class spans at most two bands, so each join key
    matches few rows even in a very large cell.
    """

    def number_applicants() -> DataFrame:
        queue = materialize(
            waitlist.selectExpr("id", *CELL_KEY, "data_inscricao"), "waiting"
        )
        return with_running_totals(queue, CELL_KEY, QUEUE_ORDER, {"place": "1"})

    def number_seats() -> DataFrame:
        available_classes = classes.filter(
            "free > 0 AND escola_id IS NOT NULL AND serie_id IS NOT NULL"
        )
        free_seats = materialize(
            available_classes.selectExpr("turma_id", *CELL_KEY, "free"), "free-seats"
        )
        return with_running_totals(
            free_seats, CELL_KEY, ["turma_id"], {"last_place": "free"}
        )

    queue, seats = run_concurrently(
        waitlist.sparkSession, number_applicants, number_seats
    )
    bands_sql = f"explode(sequence((last_place - free) DIV {class_size}, (last_place - 1) DIV {class_size}))"
    return (
        extend(queue, band=f"(place - 1) DIV {class_size}")
        .join(extend(seats, band=bands_sql), [*CELL_KEY, "band"])
        .filter("place > last_place - free AND place <= last_place")
        .selectExpr("id", *CELL_KEY, "place", "turma_id")
    )


def merge_seats(seat_list: DataFrame, new_seats: DataFrame) -> DataFrame:
    """Append the ``new_seats`` that are not already in ``seat_list``. The merge is idempotent."""
    join_keys = ["id", "turma_id"]
    return seat_list.unionByName(
        new_seats.select(join_keys).join(seat_list.distinct(), join_keys, "left_anti")
    )
