"""Regional outreach metrics: applicant counts, schools of origin and waiting times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.identity import clean_origin
from seatwright.functions.signup_time import parse_signup_time
from seatwright.operators.classes import with_region
from seatwright.operators.frames import aggregate, extend
from seatwright.operators.sequences import top_n_per_group

# An HLL sketch with 2^14 registers has a standard error of 0.8% and is nearly exact at low cardinalities.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000


def get_top_origin_schools(
    applicants: DataFrame, forms: DataFrame, schools: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each region's ``top_n`` day schools of origin, ranked by number of roster applicants."""
    regions = with_region(applicants.selectExpr("id", "escola_id"), schools)
    # Pre-aggregate on the raw school name so that far fewer strings need cleaning.
    raw_counts = (
        forms.join(regions.select("id", "regiao_id"), "id")
        .groupBy("regiao_id", "nome_escola_origem")
        .count()
    )
    cleaned = raw_counts.withColumn("origin", clean_origin())
    counts = aggregate(
        cleaned, ["regiao_id", "origin"], applicants="sum(IF(origin IS NULL, 0, count))"
    )
    ranked = top_n_per_group(
        counts.filter("applicants > 0"),
        ["regiao_id"],
        ["-applicants", "origin"],
        top_n,
        "place",
    )
    return ranked.selectExpr("regiao_id", "INT(place) AS place", "origin", "applicants")


def estimate_distinct_applicants(forms: DataFrame, schools: DataFrame) -> DataFrame:
    """Count forms and estimate distinct applicants per region and month.

    Subtotals merge the HLL sketches to avoid double counting.
    """
    with_month = forms.filter("cpf IS NOT NULL").withColumn(
        "month", F.trunc(parse_signup_time().cast("date"), "month")
    )
    # Hash cpf first: the sketch ignores empty strings, but an empty cpf must count as a distinct value.
    monthly_sketches = aggregate(
        with_region(with_month, schools),
        ["regiao_id", "month"],
        forms="count(month)",
        sketch=f"hll_sketch_agg(xxhash64(cpf), {_SKETCH_BITS})",
    ).filter("forms > 0")
    return (
        monthly_sketches.rollup("regiao_id", "month")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'region_month' WHEN 1 THEN 'region' ELSE 'total' END AS level"
            ),
            F.expr("sum(forms) AS forms"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS people"),
        )
        .selectExpr(
            "level", "regiao_id", "month", "forms", "least(people, forms) AS people"
        )
    )


def estimate_waiting_days(
    applicants: DataFrame, schools: DataFrame, year: int
) -> DataFrame:
    """Estimate the p50, p90 and p99 of days from sign-up to the start of ``year``, per region and grade."""
    waits = extend(
        with_region(applicants, schools),
        wait=f"BIGINT(datediff(make_date({year}, 1, 1), data_inscricao))",
    )
    return aggregate(
        waits,
        ["regiao_id", "serie_id"],
        applicants="count(*)",
        waits=f"percentile_approx(wait, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    ).selectExpr(
        "* EXCEPT (waits)", "waits[0] AS p50", "waits[1] AS p90", "waits[2] AS p99"
    )
