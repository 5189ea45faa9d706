"""Entity resolution: link records by CPF or email address, within and across the two rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwright.functions.identity import clean_cpf, clean_email
from seatwright.operators.components import connected_components
from seatwright.operators.frames import aggregate, extend
from seatwright.operators.joins import lookup, tiled_join
from seatwright.operators.rosters import union_rosters
from seatwright.session import run_concurrently
from seatwright.sources.scratch import materialize

PLACEHOLDER_THRESHOLD = 25
"""Values that occur more often than this, such as a shared dummy email, are treated as placeholders and not linked."""


def find_roster_overlap(enrolled: DataFrame, applicants: DataFrame) -> DataFrame:
    """Return the pairs of enrolled students and applicants that have the same normalized CPF."""

    def prepare_roster(roster: DataFrame, prefix: str) -> DataFrame:
        normalized = roster.withColumn("clean_cpf", clean_cpf()).selectExpr(
            "clean_cpf",
            f"id AS {prefix}_id",
            f"cpf AS {prefix}_cpf",
            f"array(escola_id, serie_id) AS {prefix}_cell",
        )
        return materialize(normalized, f"{prefix}-numbers").filter(
            "clean_cpf IS NOT NULL"
        )

    spark = enrolled.sparkSession
    left, right = run_concurrently(
        spark,
        lambda: prepare_roster(enrolled, "enrolled"),
        lambda: prepare_roster(applicants, "applicant"),
    )
    return tiled_join(
        left, right, ["clean_cpf"], "enrolled_id", "applicant_id"
    ).selectExpr(
        "enrolled_id",
        "applicant_id",
        "clean_cpf",
        "enrolled_cpf = applicant_cpf AS same_text",
        "enrolled_cell = applicant_cell AS same_cell",
    )


def cluster_person_records(students: DataFrame, forms: DataFrame) -> DataFrame:
    """Cluster records that are transitively linked by a shared CPF or email address.

    Each shared value is represented by its record with the lowest ``cod``, so a record adds at most one edge, between
    the representatives of its two values. Connected components runs only on those edges, which are few in practice.
    """
    normalized = union_rosters(students, forms).select(
        "cod", clean_cpf().alias("cpf"), clean_email().alias("email")
    )
    records = materialize(normalized, "identifiers")
    # Only emails contain an @, so CPFs and emails can share a column without colliding.
    identifiers = records.selectExpr(
        "cod", "explode(array(cpf, email)) AS value"
    ).filter("value IS NOT NULL")
    shared = (
        identifiers.groupBy("value")
        .count()
        .filter(f"count BETWEEN 2 AND {PLACEHOLDER_THRESHOLD}")
        .select("value")
    )
    matches = lookup(
        identifiers,
        materialize(shared, "shared-values"),
        ["value"],
        "inner",
        spread_by="cod",
    )
    representatives = matches.selectExpr(
        "cod", "min(cod) OVER (PARTITION BY value) AS first"
    )
    links = materialize(
        aggregate(representatives, ["cod"], node="min(first)", other="max(first)"),
        "links",
    )

    components = connected_components(
        links.filter("node <> other").selectExpr("node AS a", "other AS b").distinct()
    )
    members = extend(
        lookup(links, components, ["node"], spread_by="cod"),
        root="coalesce(component, node)",
    )
    clusters = materialize(
        aggregate(members, ["root"], person="min(cod)", records="count(*)"), "clusters"
    )
    labelled = lookup(
        members, clusters, ["root"], spread_by="cod", counted_by="records"
    )
    return records.join(labelled, "cod", "left").selectExpr(
        "cod", "coalesce(person, cod) AS person", "coalesce(records, 1) AS records"
    )
