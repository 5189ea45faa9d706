"""Helpers for collecting execution metrics from the Spark event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

_RECORDING_PROPERTY = "seatwright.test.recording"


@dataclass
class ExecutionMetrics:
    """Job count, physical plan per query, and task metrics per stage."""

    jobs: int = 0
    plans: list[str] = field(default_factory=list)
    stages: dict[int, list[dict]] = field(default_factory=lambda: defaultdict(list))

    @property
    def rows_read(self) -> int:
        return sum(
            task["Input Metrics"]["Records Read"]
            for tasks in self.stages.values()
            for task in tasks
        )

    def shuffled(self, unit: str) -> int:
        """Return the total shuffle write across all tasks, in ``Records`` or ``Bytes``."""
        write_metrics = (
            task["Shuffle Write Metrics"]
            for tasks in self.stages.values()
            for task in tasks
        )
        return sum(metrics[f"Shuffle {unit} Written"] for metrics in write_metrics)


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Record metrics for jobs started inside the ``with`` block, excluding jobs from concurrent tests.

    The yielded object is only populated when the block exits.
    """
    sc = spark.sparkContext
    recording_id = uuid4().hex
    metrics = ExecutionMetrics()
    jvm, scala_sc = sc._jvm, sc._jsc.sc()
    log_conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        recording_id,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
    )
    listener.start()
    scala_sc.addSparkListener(listener)
    sc.setLocalProperty(_RECORDING_PROPERTY, recording_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty(_RECORDING_PROPERTY, None)
        scala_sc.listenerBus().waitUntilEmpty(120_000)
        scala_sc.removeSparkListener(listener)
        listener.stop()

    events = [
        json.loads(line) for line in (folder / recording_id).read_text().splitlines()
    ]
    jobs = [
        event
        for event in events
        if "Stage IDs" in event
        and event["Properties"].get(_RECORDING_PROPERTY) == recording_id
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job["Stage IDs"]}
    execution_ids = {job["Properties"].get("spark.sql.execution.id") for job in jobs}
    metrics.jobs = len(jobs)
    for event in events:
        if (
            event["Event"].endswith("SQLExecutionStart")
            and str(event["executionId"]) in execution_ids
        ):
            metrics.plans.append(event["physicalPlanDescription"])
        elif "Task Metrics" in event and event["Stage ID"] in stage_ids:
            metrics.stages[event["Stage ID"]].append(event["Task Metrics"])
