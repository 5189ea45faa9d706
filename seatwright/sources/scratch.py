"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

A DataFrame reused by several downstream steps is written once as Parquet. This truncates its lineage,
tolerates executor loss, and gives Spark accurate size statistics for choosing a join strategy.
All data is written to a new subdirectory, which is deleted when the application exits.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from seatwright.sources.files import HadoopFolder, TemporaryFolder

# Delta encoding and Zstandard compress ids, ranks and running totals to a few bits each.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

SMALL_BUCKET_COUNT = 256
"""Maximum bucket count written without repartitioning. Above it, one file per task and bucket would be too small."""

_lock = Lock()
_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    with _lock:
        shared_dir = _get_shared_folder(spark)
        if shared_dir not in _application_folders:
            _application_folders[shared_dir] = TemporaryFolder(spark, shared_dir)
    return _scoped_folder.get() or _application_folders[shared_dir]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_current_folder(spark).path}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Write ``df`` to scratch storage and return a scan of the result. ``compact`` trades CPU for disk space."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.options(**(_COMPACT_WRITE_OPTIONS if compact else {})).parquet(path)
    return spark.read.load(path, "parquet", df.schema)


def materialize_by_id(df: DataFrame, label: str, num_buckets: int) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``id`` so that joins on ``id`` do not shuffle these rows.

    Spark only reads bucketing metadata from the catalog, so an external table is created and dropped before returning.
    """
    if num_buckets < 2:
        return materialize(df, label)
    spark = df.sparkSession
    table = f"seatwright_{uuid4().hex}"
    partitioned_df = (
        df if num_buckets <= SMALL_BUCKET_COUNT else df.repartition(num_buckets, "id")
    )
    writer = (
        partitioned_df.write.bucketBy(num_buckets, "id")
        .sortBy("id")
        .options(**_COMPACT_WRITE_OPTIONS)
    )
    writer.saveAsTable(
        table, "parquet", path=HadoopFolder(spark, new_scratch_path(spark, label)).uri
    )
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context on exit. Intended for long-running applications."""
    folder = TemporaryFolder(spark, _get_current_folder(spark).path)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()
