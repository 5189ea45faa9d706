"""Streaming jobs that track applicant demand and raise alerts when it exceeds the free seats.

A form with a lower id supersedes the same person's stored form, so a cell's applicant count can fall as well as
rise. Both jobs store each person's current form and convert each batch into form inserts and deletes.
A batch reads only the stored rows for the people and cells it affects.
Enrolled students are counted once, on the first start. If they or the settings change, use a new location.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from seatwright.operators import classes, priority, rosters
from seatwright.operators.frames import aggregate, extend, union_by_name, sum_measures
from seatwright.operators.options import join_queue_to_cells
from seatwright.operators.sequences import measure_size
from seatwright.plans.network import Network
from seatwright.sources.schemas import CELL_KEY
from seatwright.sources.scratch import materialize
from seatwright.streaming.changelog import TOMBSTONE_COLUMN, KeyedTable
from seatwright.streaming.job import StreamJob

_CELL_KEY_DDL = "escola_id BIGINT, serie_id BIGINT"
_QUEUE_COLUMNS = ["id", *CELL_KEY, "data_inscricao"]
_QUEUE_PARTITION_KEY = [*CELL_KEY, "in_front"]
_FORMS_TABLE = KeyedTable(
    f"id BIGINT, cpf STRING, {_CELL_KEY_DDL}, data_inscricao TIMESTAMP_NTZ, reason STRING",
    ["id"],
    ["cpf"],
)
_DEMAND_TABLE = KeyedTable(
    f"{_CELL_KEY_DDL}, enrolled BIGINT, applicants BIGINT, existing_classes BIGINT, demanda BIGINT",
    CELL_KEY,
    found_by=CELL_KEY,
)
_QUEUE_TABLE = KeyedTable(
    f"id BIGINT, {_CELL_KEY_DDL}, data_inscricao TIMESTAMP_NTZ, in_front BOOLEAN",
    ["id", "in_front"],
    _QUEUE_PARTITION_KEY,
)
_ALERTS_TABLE = KeyedTable(
    f"{_CELL_KEY_DDL}, free_seats BIGINT, applicants BIGINT, first_over_id BIGINT, full_since TIMESTAMP_NTZ",
    CELL_KEY,
)
_FORM_COLUMNS = ["id", "cpf", *CELL_KEY, "data_inscricao", "reason"]


class LiveDemand(StreamJob):
    """Maintains student counts and demand for each school and grade."""

    TABLES = {"forms": _FORMS_TABLE, "demand": _DEMAND_TABLE}

    def __init__(self, network: Network, location: str):
        super().__init__(network.spark, location)
        network.settings.require(
            "ano_planejamento",
            "otimiza_dentro_do_ano",
            "possibilita_abertura_novas_turmas",
        )
        self.network = network

    def initial_rows(self) -> Mapping[str, DataFrame]:
        enrolled_df = rosters.filter_accepted(self.network.screen_enrolled())
        cell_counts_df = classes.count_by_cell(
            enrolled_df, self.store.read("forms"), self.network.tables["turma"]
        )
        return {"demand": classes.with_demand(cell_counts_df, self.network.settings)}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "id", "cpf", *CELL_KEY, "ano_referencia", "data_inscricao"
        )

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        form_changes_df = materialize(
            self._entering_and_leaving(batch_df), "form-changes"
        )
        deltas_df = aggregate(
            rosters.filter_accepted(form_changes_df),
            CELL_KEY,
            applicants=f"sum(IF({TOMBSTONE_COLUMN}, -1, 1))",
        )
        stored_df = self.store.read("demand", matching=deltas_df.selectExpr(*CELL_KEY))
        cell_counts_df = aggregate(
            union_by_name(stored_df, deltas_df),
            CELL_KEY,
            **sum_measures(*classes.COUNT_COLUMNS),
        )
        return {
            "forms": form_changes_df,
            "demand": classes.with_demand(cell_counts_df, self.network.settings),
        }

    def _entering_and_leaving(self, batch_df: DataFrame) -> DataFrame:
        form_struct = f"struct({', '.join(_FORM_COLUMNS)})"
        screened_df = rosters.screen_applicants(
            batch_df, self.network.tables["serie"], self.network.settings
        )
        incoming_df = screened_df.selectExpr(f"{form_struct} AS new")
        stored_df = self.store.read(
            "forms", matching=batch_df.select("cpf").distinct()
        ).selectExpr(f"{form_struct} AS old")
        return (
            stored_df.join(
                incoming_df,
                stored_df["old.cpf"].eqNullSafe(incoming_df["new.cpf"]),
                "right",
            )
            .filter("old IS NULL OR new.id < old.id")
            .selectExpr(
                f"stack(2, new, false, old, true) AS (form, {TOMBSTONE_COLUMN})"
            )
            .filter("form IS NOT NULL")
            .selectExpr("form.*", TOMBSTONE_COLUMN)
        )

    def result(self) -> DataFrame:
        return classes.build_demand_report(self.store.read("demand"))


class OversubscriptionAlerts(LiveDemand):
    """Maintains an alert for each cell with more applicants than free seats in its existing classes.

    An alert identifies the first applicant over capacity. Each queue is stored in two parts: the *front*, up to
    and including that applicant, and the *tail*. New forms are ranked against the front only. The tail, which can be
    arbitrarily long, is read only when an applicant is removed from the front.
    """

    TABLES = {**LiveDemand.TABLES, "queue": _QUEUE_TABLE, "alerts": _ALERTS_TABLE}

    def __init__(self, network: Network, location: str):
        super().__init__(network, location)
        self._free_seats = (
            f"greatest(existing_classes * {network.settings.class_size}L - enrolled, 0)"
        )

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        base_changes = super().changes(batch_df)
        form_changes_df = base_changes["forms"]
        demand_df = materialize(base_changes["demand"], "touched-cells")
        affected_cells_df = demand_df.selectExpr(
            *CELL_KEY, f"{self._free_seats} AS free_seats", "applicants"
        )
        applicant_changes_df = rosters.filter_accepted(form_changes_df).select(
            *_QUEUE_COLUMNS, TOMBSTONE_COLUMN
        )
        candidates_df = materialize(
            self._contenders(affected_cells_df, applicant_changes_df), "contenders"
        )
        active_df = candidates_df.filter("NOT leaves")
        ranked_df = priority.queue(
            join_queue_to_cells(active_df, affected_cells_df),
            measure_size(active_df, CELL_KEY),
        )
        ranked_df = materialize(
            extend(ranked_df, now_in_front="queue_place <= free_seats + 1"), "ranked"
        )

        upserts_df = ranked_df.filter("NOT in_front <=> now_in_front")
        deletes_df = union_by_name(
            candidates_df.filter("leaves"), upserts_df.filter("in_front IS NOT NULL")
        )
        queue_changes_df = union_by_name(
            upserts_df.selectExpr(
                *_QUEUE_COLUMNS,
                "now_in_front AS in_front",
                f"false AS {TOMBSTONE_COLUMN}",
            ),
            deletes_df.selectExpr(
                *_QUEUE_COLUMNS, "in_front", f"true AS {TOMBSTONE_COLUMN}"
            ),
        )
        oversubscribed_df = ranked_df.filter("queue_place = free_seats + 1").selectExpr(
            *CELL_KEY,
            "free_seats",
            "applicants",
            "id AS first_over_id",
            "data_inscricao AS full_since",
        )
        alerts_df = union_by_name(
            oversubscribed_df, affected_cells_df.filter("applicants <= free_seats")
        )
        tombstone_expr = f"first_over_id IS NULL AS {TOMBSTONE_COLUMN}"
        return {
            "forms": form_changes_df,
            "demand": demand_df,
            "queue": queue_changes_df,
            "alerts": alerts_df.selectExpr("*", tombstone_expr),
        }

    def _contenders(self, cells_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return removed applicants (``leaves``) and candidates for the new front, with their stored ``in_front`` flag."""
        deletes_df = changes_df.filter(TOMBSTONE_COLUMN).drop(TOMBSTONE_COLUMN)
        fronts_df = self.store.read(
            "queue", matching=cells_df.selectExpr(*CELL_KEY, "true AS in_front")
        )
        flagged_df = fronts_df.join(
            extend(deletes_df, leaves="true"), _QUEUE_COLUMNS, "full"
        ).fillna(False, ["in_front", "leaves"])
        flagged_df = materialize(flagged_df, "fronts")
        tail_keys_df = (
            flagged_df.filter("in_front AND leaves")
            .selectExpr(*CELL_KEY, "false AS in_front")
            .distinct()
        )
        tails_df = self.store.read("queue", matching=tail_keys_df).join(
            deletes_df, "id", "left_anti"
        )
        return union_by_name(
            flagged_df,
            extend(
                union_by_name(
                    tails_df,
                    changes_df.filter(f"NOT {TOMBSTONE_COLUMN}").drop(TOMBSTONE_COLUMN),
                ),
                leaves="false",
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read("alerts")
