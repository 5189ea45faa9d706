"""SparkSession configuration and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ARROW_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULTS = {
    # Python workers process large rows a few at a time, so bigger batches would only use more JVM and Python memory.
    ARROW_BATCH_KEY: "8m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting wide rows, but only when AQE finds every build-side partition small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The streaming jobs keep state for every person and seat, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A planning run generates about 250 codegen classes, most of them repeatedly. These settings let Spark reuse them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}

GROUP_ROWS_KEY = "spark.seatwright.groupRows"
GROUP_ROWS_DEFAULT = 20_000

BUCKET_BYTES_KEY = "spark.seatwright.bucketBytes"
BUCKET_BYTES_DEFAULT = 16 * 2**20


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. On a cluster, omit ``master`` and let ``spark-submit`` set it."""
    builder = SparkSession.builder.appName("seatwright").config(
        map={**DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the row count per key above which joins and windows may split a skewed group."""
    return int(spark.conf.get(GROUP_ROWS_KEY, str(GROUP_ROWS_DEFAULT)))


def get_bucket_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes of a stored input table that one task should sort or join."""
    return int(spark.conf.get(BUCKET_BYTES_KEY, str(BUCKET_BYTES_DEFAULT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them, and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
