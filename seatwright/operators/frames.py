"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def aggregate(df: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def extend(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns with the named SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_measures(*columns: str) -> dict[str, str]:
    """Build measures for :func:`aggregate` that sum each column, returning 0 for empty or all-null input."""
    return {column: f"coalesce(sum({column}), 0)" for column in columns}


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, so reading it does not start Python workers."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
