"""Streaming job that tracks the seat assignments staff add to the draft plan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from seatwright.operators.audits import class_capacity_sql, get_usable_seats
from seatwright.operators.frames import aggregate, union_by_name, sum_measures
from seatwright.plans.network import Network
from seatwright.sources.schemas import APPLICANT, ENROLLED
from seatwright.sources.scratch import materialize
from seatwright.streaming.changelog import KeyedTable
from seatwright.streaming.job import StreamJob

_SEAT_KEY = ["kind", "id", "turma_id"]
_CLASS_KEY = ["turma_id"]


def union_seat_streams(
    enrolled_seats_df: DataFrame, applicant_seats_df: DataFrame
) -> DataFrame:
    """Union the usable seats from the enrolled and applicant streams."""
    return union_by_name(
        get_usable_seats(enrolled_seats_df, ENROLLED),
        get_usable_seats(applicant_seats_df, APPLICANT),
    )


class DraftLoad(StreamJob):
    """Maintains the distinct seat count of each draft class and flags classes that are over capacity."""

    TABLES = {
        "seats": KeyedTable(
            "kind STRING, id BIGINT, turma_id BIGINT", _SEAT_KEY, found_by=_SEAT_KEY
        ),
        "loads": KeyedTable(
            "turma_id BIGINT, seats BIGINT, capacity BIGINT, overfull BOOLEAN",
            _CLASS_KEY,
            _CLASS_KEY,
        ),
    }

    def __init__(self, network: Network, location: str):
        super().__init__(network.spark, location)
        self._classes = network.tables["rascunho_turma"]
        self._capacity = class_capacity_sql(network.settings.class_size)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_SEAT_KEY)

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        incoming_df = materialize(batch_df.distinct(), "arrived-seats")
        new_seats_df = materialize(
            incoming_df.join(
                self.store.read("seats", matching=incoming_df), _SEAT_KEY, "left_anti"
            ),
            "new-seats",
        )
        deltas_df = aggregate(new_seats_df, _CLASS_KEY, seats="count(*)")
        stored_df = self.store.read("loads", matching=deltas_df.select("turma_id"))
        seat_counts_df = aggregate(
            union_by_name(stored_df, deltas_df), ["turma_id"], **sum_measures("seats")
        ).join(self._classes, "turma_id", "left")
        loads_df = seat_counts_df.selectExpr(
            "turma_id",
            "seats",
            f"{self._capacity} AS capacity",
            "seats > capacity AS overfull",
        )
        return {"seats": new_seats_df, "loads": loads_df}

    def result(self) -> DataFrame:
        return self.store.read("loads")
