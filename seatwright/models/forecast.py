"""Forecast each region's daily sign-ups for the December before the planned year.

The forecast is the product of four factors, all estimated from forms dated before that December:

* *seasonality*: the network-wide level around the same date a year earlier;
* *growth*: the year-over-year ratio for the last six months;
* *day of week*: the weekday's typical share of weekly volume;
* *region*: the region's share of the last year's forms.

The first three are pooled across regions, because most regions have too little data to estimate their own.
With less than a year of history, the mean of the last four weeks replaces seasonality and growth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwright.functions.signup_time import parse_signup_time
from seatwright.operators.classes import with_region
from seatwright.operators.frames import aggregate, extend
from seatwright.sources.scratch import materialize

_FORECAST_DAYS = 31
_YEAR_DAYS = 365
_HALF_YEAR_DAYS = 182
_RECENT_WINDOW_DAYS = 28
_SEASONAL_RADIUS_DAYS = 7
# Pseudocount added to both sides of a ratio, which shrinks factors estimated from little data towards 1.
_SMOOTHING = 20


def count_daily_forms(
    forms: DataFrame, schools: DataFrame, regions: DataFrame
) -> DataFrame:
    """Count forms per region and day, excluding unknown regions."""
    dated = forms.select("escola_id", parse_signup_time().cast("date").alias("day"))
    per_school = aggregate(dated, ["escola_id", "day"], forms="count(day)").filter(
        "forms > 0"
    )
    per_region = aggregate(
        with_region(per_school, schools, spread_by="day"),
        ["regiao_id", "day"],
        forms="sum(forms)",
    )
    return per_region.join(regions, "regiao_id", "left_semi")


def forecast_december(
    forms: DataFrame, schools: DataFrame, regions: DataFrame, planned_year: int
) -> DataFrame:
    """Return one row per region and day with the ``forecast``, the ``actual`` count and a constant ``baseline``."""
    start = f"make_date({planned_year - 1}, 12, 1)"
    counts = materialize(
        extend(
            count_daily_forms(forms, schools, regions), ago=f"datediff({start}, day)"
        ),
        "daily-counts",
    )
    history = aggregate(counts.filter("ago > 0"), ["day", "ago"], forms="sum(forms)")
    weekday_factors, levels, last_year_total = _fit_seasonal_model(
        history, year_length=f"datediff({start}, add_months({start}, -12))"
    )

    totals = aggregate(
        counts.filter(f"ago BETWEEN 1 AND {_YEAR_DAYS}"),
        ["regiao_id"],
        total="sum(forms)",
    )
    calendar = regions.join(totals, "regiao_id", "left").selectExpr(
        "regiao_id",
        "coalesce(total, 0) AS total",
        f"explode(sequence({start}, date_add({start}, {_FORECAST_DAYS - 1}))) AS day",
    )
    network_forecast = f"{_double_array_sql(levels)}[dayofmonth(day) - 1] * {_double_array_sql(weekday_factors)}[weekday(day)]"
    return calendar.join(counts, ["regiao_id", "day"], "left").selectExpr(
        "regiao_id",
        "day",
        "coalesce(forms, 0) AS actual",
        f"total / {_YEAR_DAYS}D AS baseline",
        f"{network_forecast} * total / {max(last_year_total, 1)}D AS forecast",
    )


def _fit_seasonal_model(
    history: DataFrame, year_length: str
) -> tuple[list[float], list[float], int]:
    """Return the weekday factors (Monday first), the network-wide level per forecast day and last year's form count."""

    def sum_forms_sql(min_days_ago: int | str, max_days_ago: int | str) -> str:
        return f"coalesce(sum(IF(ago BETWEEN {min_days_ago} AND {max_days_ago}, forms, 0)), 0)"

    # Spikes such as opening day would distort the weekday factors, so cap each day at twice the mean of the
    # other days in its week, plus a margin for noise.
    other_days_mean = "(sum(forms) OVER (PARTITION BY (ago - 1) DIV 7) - forms) / 6"
    capped = extend(
        history,
        calm=f"least(forms, 2 * {other_days_mean} + 3 * sqrt({other_days_mean}) + 3)",
        offset=f"{year_length} - ago",
    )
    kernel_sums = [
        f"sum(calm * greatest({_SEASONAL_RADIUS_DAYS} - abs(offset - {day}), 0))"
        for day in range(_FORECAST_DAYS)
    ]
    stats = aggregate(
        capped,
        [],
        weekdays=f"array({', '.join(f'coalesce(sum(IF(weekday(day) = {day}, calm, 0)), 0)' for day in range(7))})",
        season=f"array({', '.join(kernel_sums)})",
        last_year=sum_forms_sql(1, _YEAR_DAYS),
        recent=sum_forms_sql(1, _RECENT_WINDOW_DAYS),
        half_year=sum_forms_sql(1, _HALF_YEAR_DAYS),
        half_year_before=sum_forms_sql(_YEAR_DAYS, _YEAR_DAYS + _HALF_YEAR_DAYS - 1),
    ).first()

    smoothed_total = sum(stats.weekdays) + 7 * _SMOOTHING
    weekday_factors = [
        7 * (count + _SMOOTHING) / smoothed_total for count in stats.weekdays
    ]
    if not stats.half_year_before or not any(stats.season):
        return (
            weekday_factors,
            [stats.recent / _RECENT_WINDOW_DAYS] * _FORECAST_DAYS,
            stats.last_year,
        )
    growth = (stats.half_year + _SMOOTHING) / (stats.half_year_before + _SMOOTHING)
    # The triangular kernel gives every weekday the same total weight, so it removes weekly seasonality.
    return (
        weekday_factors,
        [
            growth * weighted_sum / _SEASONAL_RADIUS_DAYS**2
            for weighted_sum in stats.season
        ],
        stats.last_year,
    )


def _double_array_sql(values: list[float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"
