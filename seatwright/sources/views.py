"""Catalog views that switch atomically from one set of tables to the next.

A catalog updates one view at a time, so views that referenced their files directly would mix data from two runs
during the switch, or permanently if the job failed midway. Instead, a single *hub* view references the files: it is
the union of all tables, each in its own struct column. The user-facing views select from the hub and never change,
so one ``ALTER VIEW`` switches them all. Spark prunes the other union branches during planning, so a query scans
one table with predicate pushdown and column pruning. It still lists the files of every table first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def switch_views(
    spark: SparkSession, database: str, hub_name: str, table_paths: Mapping[str, str]
) -> None:
    """Point a view for each table in ``table_paths`` at its Parquet directory. Rerun to finish an interrupted switch."""
    if not table_paths:
        return
    hub_view = f"{database}.{quote_identifier(hub_name)}"
    schemas = {
        table: spark.read.parquet(path).schema for table, path in table_paths.items()
    }
    union_sql = " UNION ALL ".join(
        _build_union_branch(table, path, schemas) for table, path in table_paths.items()
    )
    # Use ALTER because replacing a view drops it first, leaving a window in which it does not exist.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(hub_view) else 'CREATE'} VIEW {hub_view} AS {union_sql}"
    )

    comment = f"Current rows, read through {hub_name}"
    for table in table_paths:
        view = f"{database}.{quote_identifier(table)}"
        if (
            not spark.catalog.tableExists(view)
            or spark.catalog.getTable(view).description != comment
        ):
            select_sql = f"SELECT {quote_identifier(table)}.* FROM {hub_view} WHERE _table = {table!r}"
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT {comment!r} WITH SCHEMA EVOLUTION AS {select_sql}"
            )


def _build_union_branch(
    table: str, path: str, schemas: Mapping[str, StructType]
) -> str:
    null_structs = {
        name: f"CAST(NULL AS STRUCT<{schema.toDDL()}>)"
        for name, schema in schemas.items()
    }
    select_list = ", ".join(
        f"{expr} AS {quote_identifier(name)}"
        for name, expr in (null_structs | {table: "struct(*)"}).items()
    )
    return f"SELECT {table!r} AS _table, {select_list} FROM parquet.{quote_identifier(path)}"
