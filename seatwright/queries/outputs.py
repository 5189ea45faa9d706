"""Default output locations for queries that publish tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

from seatwright.sources.releases import ReleaseStore
from seatwright.sources.scratch import new_scratch_path

RESULTS_KEY = "spark.seatwright.results"


def get_output_store(
    spark: SparkSession, output: str | None, label: str
) -> ReleaseStore:
    """Return a store at ``output``, defaulting to ``label`` under the session's results directory.

    If neither is set, assume the caller only needs the returned DataFrame and use a scratch path.
    """
    results_dir = spark.conf.get(RESULTS_KEY, None)
    return ReleaseStore(
        spark,
        output
        or (
            f"{results_dir.rstrip('/')}/{label}"
            if results_dir
            else new_scratch_path(spark, label)
        ),
    )


def get_empty_location(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output``, defaulting to a unique location with no existing releases."""
    return get_output_store(spark, output, f"{label}-{uuid4().hex[:8]}").location
