"""Storage-independent access to the input tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatwright.errors import SchemaMismatch
from seatwright.session import run_concurrently
from seatwright.sources.schemas import SCHEMAS


class Tables:
    """Lazily loaded input tables, accessed by name and limited to their declared columns.

    ``read`` loads a table, and ``describe`` returns its actual schema in storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame],
        describe: Callable[[str], StructType],
    ):
        self.spark = spark
        self._read = read
        self._describe = describe
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Tables:
        """Load Parquet or ORC tables, each from a file or directory named ``<folder>/<table>.<format>``."""

        def get_table_path(name: str) -> str:
            return f"{folder}/{name}.{file_format}"

        return cls(
            spark,
            read=lambda name: spark.read.load(
                get_table_path(name), file_format, SCHEMAS[name]
            ),
            describe=lambda name: spark.read.load(
                get_table_path(name), file_format
            ).schema,
        )

    @classmethod
    def opened_by(
        cls, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> Tables:
        """Load tables from any source that provides its own schema, such as ``partial(spark.read.jdbc, url)``."""
        return cls(
            spark,
            read=lambda name: load_table(name).selectExpr(*SCHEMAS[name].names),
            describe=lambda name: load_table(name).schema,
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> Tables:
        """Load tables from a database in the session's catalog."""
        return cls.opened_by(spark, lambda name: spark.table(f"{database}.{name}"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            self.spark,
            read=lambda name: overrides[name] if name in overrides else self[name],
            describe=lambda name: (
                overrides[name].schema if name in overrides else self._describe(name)
            ),
        )

    def check_schemas(self, *names: str) -> None:
        """Raise ``SchemaMismatch``, naming the table and column, if a declared column is missing or has the wrong type.

        Spark reads a column missing from a file as nulls, which would silently produce an empty roster.
        """
        actual_schemas = run_concurrently(
            self.spark, *(partial(self._describe, name) for name in names)
        )
        mismatches = [
            mismatch
            for name, schema in zip(names, actual_schemas)
            for mismatch in _find_schema_mismatches(name, schema)
        ]
        if mismatches:
            raise SchemaMismatch("; ".join(mismatches))


def _find_schema_mismatches(name: str, actual_schema: StructType) -> list[str]:
    actual_types = {
        column.name.lower(): column.dataType.simpleString() for column in actual_schema
    }
    return [
        f"{name}.{column.name} is {actual_types.get(column.name, 'missing')}, expected {column.dataType.simpleString()}"
        for column in SCHEMAS[name]
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
