"""Data quality checks to run on the raw inputs before planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwright.operators import quality
from seatwright.settings import check_parameters
from seatwright.sources.schemas import PLANNING_TABLES
from seatwright.sources.tables import Tables


def scan_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of the seven input tables, and count the nulls and blanks in each column."""
    tables = Tables.in_folder(spark, data_dir)
    tables.check_schemas(*PLANNING_TABLES)
    return quality.profile_completeness(tables, PLANNING_TABLES)


def parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine settings parsed as integers, each with its validation status."""
    return check_parameters(Tables.in_folder(spark, data_dir)["parametro"])


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the student, form, class and school rows with orphaned foreign keys."""
    return quality.count_orphaned_rows(Tables.in_folder(spark, data_dir))


def parse_signup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each form's sign-up timestamp, and flag missing and malformed values."""
    return quality.parse_signup_times(
        Tables.in_folder(spark, data_dir)["formulario_inscricao"]
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants whose duplicate forms conflict, or who lose queue priority through deduplication."""
    return quality.find_conflicting_forms(
        Tables.in_folder(spark, data_dir)["formulario_inscricao"]
    )
