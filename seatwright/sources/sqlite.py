"""Input table reader for school networks that store their records in an SQLite file."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from seatwright.sources.schemas import SCHEMAS
from seatwright.sources.tables import Tables

_ROWS_PER_BATCH = 10_000


def sqlite_tables(spark: SparkSession, path: str) -> Tables:
    """Open the tables in the SQLite file at ``path`` read-only. The file must be accessible to every executor.

    Each task reads its own rowid range, so no JDBC driver is needed and no single process handles all rows.
    """
    uri = f"{Path(path).resolve().as_uri()}?mode=ro"
    return Tables(
        spark,
        read=lambda name: _read(spark, uri, name),
        describe=lambda name: _describe(uri, name),
    )


def _describe(uri: str, table: str) -> StructType:
    """Return the declared columns present in the table. SQLite is dynamically typed, so types are checked on read."""
    with closing(sqlite3.connect(uri, uri=True)) as connection:
        actual_columns = {
            name.lower()
            for (name,) in connection.execute(
                "SELECT name FROM pragma_table_info(?)", [table]
            )
        }
    return StructType(
        [column for column in SCHEMAS[table] if column.name in actual_columns]
    )


def _read(spark: SparkSession, uri: str, table: str) -> DataFrame:
    schema = SCHEMAS[table]
    arrow_schema = to_arrow_schema(schema)
    select_exprs = (
        f"CAST({c.name} AS TEXT)" if c.dataType == StringType() else c.name
        for c in schema
    )
    query = f"SELECT {', '.join(select_exprs)} FROM {table} WHERE rowid BETWEEN ? AND ?"
    with closing(sqlite3.connect(uri, uri=True)) as connection:
        min_rowid, max_rowid = connection.execute(
            f"SELECT ifnull(min(rowid), 0), ifnull(max(rowid), 0) FROM {table}"
        ).fetchone()
    num_partitions = min(
        spark.sparkContext.defaultParallelism,
        (max_rowid - min_rowid) // _ROWS_PER_BATCH + 1,
    )
    stride = (max_rowid - min_rowid) // num_partitions + 1

    def read_rowid_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        range_starts = [
            min_rowid + partition_id * stride
            for batch in batches
            for partition_id in batch["id"].to_pylist()
        ]
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            for start in range_starts:
                cursor = connection.execute(
                    query, [start, min(start + stride - 1, max_rowid)]
                )
                while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                    arrays = [
                        pa.array(column).cast(arrow_type)
                        for column, arrow_type in zip(zip(*rows), arrow_schema.types)
                    ]
                    yield pa.record_batch(arrays, schema=arrow_schema)

    return spark.range(num_partitions, numPartitions=num_partitions).mapInArrow(
        read_rowid_ranges, schema
    )
