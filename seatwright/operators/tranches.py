"""Split applicant queues into tranches, and tranches into funding steps.

A *tranche* is a contiguous range of a cell's queue that ends where a class reaches capacity. It holds at most one
class of applicants, so a skewed cell becomes many small tranches. Tranches can be funded independently, because an
earlier tranche of a cell is always worth at least as much as a later one.

A tranche is funded in *steps*. The first covers its new class, if it needs one, plus the applicants that maximize
that class's gain-to-cost ratio. Each later step adds one applicant. The ratio never increases from step to step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwright.functions.scoring import SCORE_TYPE, Weights, ceil_div, plan_cost
from seatwright.operators.frames import aggregate, extend
from seatwright.operators.options import filter_admissible
from seatwright.settings import Settings
from seatwright.sources.schemas import CELL_KEY

TRANCHE_KEYS = [*CELL_KEY, "tranche"]

FUNDING_ORDER = ["urgency", "urgency_fraction", *TRANCHE_KEYS, "taken"]
"""Sort order for steps, by descending gain-to-cost ratio. Zero-cost steps have a null ``urgency`` and sort first."""

# Fixed-point scale for the fraction. It distinguishes any two ratios as long as a full class costs under three billion.
_FRACTION_PARTS = 9 * 10**18


def build_tranches(
    queue_df: DataFrame, cells_df: DataFrame, weights: Weights, settings: Settings
) -> DataFrame:
    """Return one row per tranche, with the ``steps`` that are worth funding.

    ``opens`` is 1 if the tranche needs a new class, and ``gains[m]`` is the score added by its first *m*
    applicants. Each step increases the ``taken`` count by ``admitted``, and has a ``gain`` and a ``cost``.
    """
    tranches_df = aggregate(
        extend(
            filter_admissible(queue_df, cells_df),
            tranche=ceil_div("enrolled + queue_place", "class_size"),
        ),
        TRANCHE_KEYS,
        opens="max(IF(tranche > min_classes, 1L, 0L))",
        rank_before="min(rank_total - signup_rank)",
        rank_totals="sort_array(collect_list(rank_total))",
    )
    empty_seat_reduction = f"(i + 1 - opens * {settings.class_size}L)"
    gain_sql = f"{weights.per_rank} * BIGINT(total - rank_before) + {empty_seat_reduction} * {weights.empty_seat}L"
    scored_df = extend(
        tranches_df,
        size="size(rank_totals)",
        gains=f"array_prepend(transform(rank_totals, (total, i) -> {gain_sql}), 0L)",
    )
    first_step_df = extend(scored_df, first_step=_first_step_size_sql(settings))
    return first_step_df.selectExpr(
        *TRANCHE_KEYS, "opens", "gains", f"{_worthwhile_steps_sql(settings)} AS steps"
    )


def _first_step_size_sql(settings: Settings) -> str:
    """Return SQL for the first step's applicant count. A new class's gain-to-cost ratio rises with size, then falls."""

    def ratio_non_decreasing_sql(m: str) -> str:
        marginal_gain = f"CAST(gains[{m}] - gains[{m} - 1] AS {SCORE_TYPE})"
        cumulative_gain = f"CAST(gains[{m} - 1] AS {SCORE_TYPE})"
        return f"{marginal_gain} * {plan_cost(settings, f'{m} - 1', '1')} >= {cumulative_gain} * {settings.student_cost}"

    return f"""CASE WHEN opens = 0 OR size = 1 THEN 1
                    WHEN {ratio_non_decreasing_sql("size")} THEN size
                    ELSE 1 + size(filter(sequence(2, size), m -> {ratio_non_decreasing_sql("m")})) END"""


def _worthwhile_steps_sql(settings: Settings) -> str:
    steps_sql = f"""transform(sequence(first_step, size), m -> struct(
        BIGINT(m) AS taken,
        IF(m = first_step, m, 1L) AS admitted,
        IF(m = first_step, opens, 0L) AS classes,
        IF(m = first_step, gains[m], gains[m] - gains[m - 1]) AS gain,
        IF(m = first_step, {plan_cost(settings, "m", "opens")}, {settings.student_cost}L) AS cost))"""
    return f"""transform(filter({steps_sql}, s -> s.gain > 0 OR (s.gain = 0 AND s.cost = 0)), s -> struct(
        -s.gain DIV IF(s.cost > 0, s.cost, NULL) AS urgency,
        CAST(try_mod(-s.gain, s.cost) AS {SCORE_TYPE}) * {_FRACTION_PARTS} DIV s.cost AS urgency_fraction,
        s.taken AS taken, s.admitted AS admitted, s.classes AS classes, s.gain AS gain, s.cost AS cost))"""
