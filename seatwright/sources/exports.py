"""Lossless CSV export and ingestion.

The dialect is RFC 4180 with LF record separators: quotes are escaped by doubling, and quoted values may contain
line breaks. An empty field is null, and ``""`` is the empty string.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from seatwright.sources.releases import ReleaseStore
from seatwright.sources.schemas import SCHEMAS

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so the file size determines the size of a read task.
_RECORDS_PER_FILE = 500_000


def write_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV export to a new directory."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(path)


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV export of ``table`` with its declared schema. A header mismatch or malformed record fails the job."""
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        # Use a sentinel that cannot occur in the data; otherwise Spark also reads "" as null.
        nullValue=uuid4().hex,
    ).csv(path, schema=SCHEMAS[table])


def ingest_export(path: str, table: str, store: ReleaseStore) -> DataFrame:
    """Overwrite ``table`` in ``store`` with the export at ``path``. A failed load leaves the existing table intact."""
    return store.publish({table: read_export(store.spark, path, table)}).read(table)
