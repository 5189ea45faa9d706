"""Shared streaming infrastructure: a source with a declared schema, checkpointing and exactly-once updates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seatwright.sources.schemas import SCHEMAS
from seatwright.sources.scratch import scratch_scope
from seatwright.streaming.changelog import ChangeLog, KeyedTable


def read_stream(
    spark: SparkSession, path: str, table: str, **options: str | int
) -> DataFrame:
    """Stream the Parquet files that land in ``path`` using the declared schema of ``table``."""
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that maintain keyed tables and a checkpoint under ``location``.

    Rows may arrive out of order and arbitrarily late, so no job sets a watermark. Changes are committed
    under their batch number, which keeps writes idempotent when Spark replays a batch after a failure.
    """

    TABLES: Mapping[str, KeyedTable]

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.store = ChangeLog(spark, f"{location}/tables", self.TABLES)
        self._progress = f"{location}/progress"

    def initial_rows(self) -> Mapping[str, DataFrame]:
        """Return the rows that seed the tables before the first micro-batch."""
        return {}

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query, including any stateful operators."""

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return the rows to upsert into each table for one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger_options`` are passed to ``DataStreamWriter.trigger``."""
        self.store.refresh()
        if not self.store.has_applied(0):
            self.store.upsert(0, self.initial_rows())
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )
        writer = writer.trigger(**trigger_options) if trigger_options else writer
        return writer.start(checkpointLocation=self._progress)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.has_applied(batch_id + 1):
            # Spark commits the state store only if the batch is fully consumed, so write the replay to a no-op sink.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(self.spark):
                self.store.upsert(batch_id + 1, self.changes(batch_df))
