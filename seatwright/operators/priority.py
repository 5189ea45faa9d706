"""Rank applicants by sign-up time, both network-wide and within each school and grade."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.signup_time import epoch_second
from seatwright.operators.frames import aggregate, extend, create_summary_df
from seatwright.operators.joins import lookup
from seatwright.operators.sequences import SizeEstimate, with_running_totals
from seatwright.sources.schemas import CELL_KEY
from seatwright.sources.scratch import materialize

_SIGNUP_SECOND_SQL = epoch_second("data_inscricao")

QUEUE_ORDER = [_SIGNUP_SECOND_SQL, "id"]

# Time buckets: a tick is 64 seconds and a period is 16,384 ticks (about 12 days). Years 1-9999 span 301,000 periods.
_TICK_SQL = "shiftright(second, 6)"
_SECOND_OF_TICK_SQL = "INT(second & 63)"
_PERIOD_SQL = "shiftright(tick, 14)"

# Broadcast up to four years of ticks (about 100 MB) when that avoids shuffling at least ten times as many rows.
_MAX_BROADCAST_TICKS = 2_000_000
_BROADCAST_MIN_RATIO = 10


def _with_tick(applicants: DataFrame) -> DataFrame:
    return applicants.selectExpr(
        "*", f"{_SIGNUP_SECOND_SQL} AS second", f"{_TICK_SQL} AS tick"
    )


@dataclass(frozen=True)
class SignupIndex:
    """Bitmap index of a roster's distinct sign-up times, used to rank applicants without a global sort.

    Each non-empty tick is one row, with a bit set for every second that has a sign-up. The index therefore stays
    under 500,000 rows per year regardless of the number of applicants, and duplicate timestamps add no overhead.
    """

    ticks: DataFrame
    periods: DataFrame
    tick_count: int
    applicants: int

    @classmethod
    def build(cls, applicants: DataFrame) -> SignupIndex:
        bitmap_sql = f"bit_or(shiftleft(1L, {_SECOND_OF_TICK_SQL}))"
        bitmaps = aggregate(
            _with_tick(applicants), ["tick"], seconds=bitmap_sql, people="count(*)"
        )
        window_sql = f"OVER (PARTITION BY {_PERIOD_SQL} ORDER BY tick DESC ROWS UNBOUNDED PRECEDING)"
        later_count_sql = f"sum(bit_count(seconds)) {window_sql} - bit_count(seconds)"
        ticks = materialize(
            extend(bitmaps, period=_PERIOD_SQL, later_in_period=later_count_sql),
            "ticks",
        )

        totals = aggregate(
            ticks,
            ["period"],
            times="sum(bit_count(seconds))",
            ticks="count(*)",
            people="sum(people)",
        )
        periods = sorted(totals.collect(), reverse=True)
        offsets = zip(
            (row.period for row in periods),
            accumulate((row.times for row in periods), initial=0),
        )
        return cls(
            ticks.drop("period", "people"),
            create_summary_df(
                applicants.sparkSession,
                offsets,
                "period BIGINT, in_later_periods BIGINT",
            ),
            tick_count=sum(row.ticks for row in periods),
            applicants=sum(row.people for row in periods),
        )

    def rank(self, applicants: DataFrame) -> DataFrame:
        """Add ``signup_rank`` (the dense rank by sign-up time, latest first) and ``peso_inscricao``."""
        if self.tick_count <= min(
            _MAX_BROADCAST_TICKS, self.applicants // _BROADCAST_MIN_RATIO
        ):
            indexed = _with_tick(applicants).join(
                F.broadcast(self.ticks), "tick", "left"
            )
        else:
            indexed = lookup(_with_tick(applicants), self.ticks, ["tick"])
        rank_sql = f"(in_later_periods + later_in_period + bit_count(shiftrightunsigned(seconds, {_SECOND_OF_TICK_SQL})))"
        with_offsets = indexed.join(
            F.broadcast(self.periods), F.expr(f"{_PERIOD_SQL} = period"), "left"
        )
        return self.weigh(
            with_offsets.selectExpr(*applicants.columns, f"{rank_sql} AS signup_rank")
        )

    def weigh(self, ranked: DataFrame) -> DataFrame:
        """Add the sign-up weight ``peso_inscricao``: ``signup_rank`` divided by the number of applicants."""
        return extend(
            ranked, peso_inscricao=f"signup_rank / {max(self.applicants, 1)}D"
        )


def queue(applicants: DataFrame, size_estimate: SizeEstimate) -> DataFrame:
    """Add ``queue_place``, the applicant's row number within the cell, earliest sign-up first."""
    return with_running_totals(
        applicants,
        CELL_KEY,
        QUEUE_ORDER,
        {"queue_place": "1"},
        size_estimate,
        stored=False,
    )


def build_ranked_queue(
    ranked: DataFrame, size_estimate: SizeEstimate, stored: bool = False
) -> DataFrame:
    """Return each applicant's ``signup_rank``, ``queue_place`` and ``rank_total`` (the cell's running sum of ranks)."""
    projected = ranked.selectExpr(
        *CELL_KEY, "id", "has_cpf", "data_inscricao", "signup_rank"
    )
    could_overflow = size_estimate.rows * size_estimate.largest_group >= 2**63
    totals = {
        "queue_place": "1",
        "rank_total": (
            "CAST(signup_rank AS DECIMAL(20))" if could_overflow else "signup_rank"
        ),
    }
    return with_running_totals(
        projected, CELL_KEY, ["-signup_rank", "id"], totals, size_estimate, stored
    )
