"""Streaming jobs that process raw application forms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from seatwright.functions.signup_time import epoch_second, parse_signup_time
from seatwright.operators.classes import with_region
from seatwright.operators.frames import aggregate, extend, union_by_name
from seatwright.operators.rosters import deduplicate_by_cpf
from seatwright.sources.schemas import SCHEMAS
from seatwright.sources.scratch import materialize
from seatwright.streaming.changelog import KeyedTable
from seatwright.streaming.job import StreamJob

BURST_GAP_MINUTES = 30

_FORM_DDL = ", ".join(
    f"{c.name} {c.dataType.simpleString()}" for c in SCHEMAS["formulario_inscricao"]
)
_DAILY_KEY = ["day", "regiao_id"]
_SPAN_DDL = "forms BIGINT, first_signup TIMESTAMP_NTZ, last_signup TIMESTAMP_NTZ"
_FORM_SPAN_AGGS = {
    "first_signup": "min(signed_up)",
    "last_signup": "max(signed_up)",
    "forms": "count(signed_up)",
}
_SPAN_MERGE_AGGS = {
    "first_signup": "min(first_signup)",
    "last_signup": "max(last_signup)",
    "forms": "sum(forms)",
}


class ApplicationUpsert(StreamJob):
    """Deduplicates applications by ``cpf``, keeping the lowest id, and counts each person's forms."""

    TABLES = {"applications": KeyedTable(f"{_FORM_DDL}, forms BIGINT", ["cpf"])}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_by_cpf(stream_df).withColumnRenamed("records", "forms")

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        return {"applications": batch_df}

    def result(self) -> DataFrame:
        return self.store.read("applications")


class DailySignups(StreamJob):
    """Counts forms by region and sign-up date. Forms with a missing or unparseable timestamp go to ``quarantine``."""

    TABLES = {
        "days": KeyedTable(
            f"day DATE, regiao_id BIGINT, {_SPAN_DDL}", _DAILY_KEY, found_by=_DAILY_KEY
        ),
        "quarantine": KeyedTable(
            "id BIGINT, escola_id BIGINT, data_inscricao STRING", ["id"]
        ),
    }

    def __init__(self, schools: DataFrame, location: str):
        super().__init__(schools.sparkSession, location)
        self._schools = schools

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "id", "escola_id", "data_inscricao", parse_signup_time().alias("signed_up")
        )

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        key_columns = self.TABLES["days"].key
        valid_df = extend(
            with_region(batch_df.filter("signed_up IS NOT NULL"), self._schools),
            day="DATE(signed_up)",
        )
        batch_stats_df = materialize(
            aggregate(valid_df, key_columns, **_FORM_SPAN_AGGS), "arrived-days"
        )
        stored_df = self.store.read(
            "days", matching=batch_stats_df.selectExpr(*key_columns)
        )
        return {
            "days": aggregate(
                union_by_name(stored_df, batch_stats_df),
                key_columns,
                **_SPAN_MERGE_AGGS,
            ),
            "quarantine": batch_df.filter("signed_up IS NULL").drop("signed_up"),
        }

    def result(self) -> DataFrame:
        return self.store.read("days")


class ResubmissionBursts(StreamJob):
    """Sessionizes each person's forms into bursts with at most 30 minutes between consecutive forms.

    State is one row per person and 30-minute tumbling window, since forms in the same window always share a burst.
    It is partially aggregated before the shuffle and bounded by the number of windows, even for a placeholder ``cpf``.
    Windows are merged into bursts at read time, so a late-arriving form can extend a burst or merge two.
    """

    TABLES = {
        "slots": KeyedTable(
            f"cpf STRING, slot BIGINT, {_SPAN_DDL}, lowest_id BIGINT", ["cpf", "slot"]
        )
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = stream_df.filter("cpf <> ''").withColumn(
            "signed_up", parse_signup_time()
        )
        with_slot_df = extend(
            parsed_df,
            slot=f"floor({epoch_second('signed_up')} / {60 * BURST_GAP_MINUTES})",
        )
        return aggregate(
            with_slot_df, ["cpf", "slot"], **_FORM_SPAN_AGGS, lowest_id="min(id)"
        )

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        return {"slots": batch_df.filter("forms > 0")}

    def result(self) -> DataFrame:
        window_spec = "OVER (PARTITION BY cpf ORDER BY slot)"
        gap_condition = f"first_signup > lag(last_signup) {window_spec} + INTERVAL {BURST_GAP_MINUTES} MINUTES"
        slots_df = extend(self.store.read("slots"), after_gap=gap_condition)
        sessionized_df = extend(slots_df, burst=f"count_if(after_gap) {window_spec}")
        bursts_df = aggregate(
            sessionized_df,
            ["cpf", "burst"],
            **_SPAN_MERGE_AGGS,
            lowest_id="min(lowest_id)",
        )
        return bursts_df.filter("forms > 1").drop("burst")
