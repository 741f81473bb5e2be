"""Run configuration and shared helpers for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodline import defaults
from moodline.functions.clock import interval
from moodline.session import default_settings, is_local, parallelism, work_folder
from moodline.sources import files
from moodline.sources.topics import FolderTopics, TopicSink

BatchCallback = Callable[[DataFrame, int], None]

MIN_CLUSTER_PARTITIONS = 256

# RocksDB keeps state on disk, so it can exceed the heap. Only the changelog is uploaded per batch.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class RunConfig:
    """A streaming job's checkpoint and table location, and its trigger settings.

    Restarting a job with the same folder resumes it. A batch is triggered every ``interval``;
    if that is ``None``, the job processes all available input and stops.

    The checkpoint fixes ``state_partitions`` permanently. Unless it or the session's shuffle
    partitions are set, a cluster gets enough to scale out, regardless of its initial core count.
    """

    folder: str
    interval: timedelta | None = defaults.BATCH_INTERVAL
    state_partitions: int | None = None

    @classmethod
    def to_end(cls, spark: SparkSession, folder: str | None = None) -> RunConfig:
        """Configure an ``availableNow`` run, in a new folder unless one is given."""
        return cls(folder or work_folder(spark, "stream"), interval=None)

    @property
    def checkpoint(self) -> str:
        """The checkpoint location, which holds the job's progress and state."""
        return f"{self.folder}/checkpoint"

    def topics(self, spark: SparkSession) -> FolderTopics:
        """Return file-backed topics in the job's folder, for runs without a broker."""
        return FolderTopics(spark, f"{self.folder}/topics")

    def partitions(self, spark: SparkSession) -> int:
        """Return the number of state and shuffle partitions for the job."""
        use_session_value = is_local(spark) or spark.conf.get(
            "spark.sql.shuffle.partitions", None
        )
        min_partitions = 1 if use_session_value else MIN_CLUSTER_PARTITIONS
        return self.state_partitions or max(parallelism(spark), min_partitions)

    def last_batch(self, spark: SparkSession) -> int:
        """Return the ID of the last batch started, or -1 if there is none."""
        return max(self._logged(spark, "offsets"), default=-1)

    def for_each_batch(
        self, df: DataFrame, callback: BatchCallback, mode: str = "append"
    ) -> StreamingQuery:
        """Run ``callback`` per batch. If it raises, the job fails; a restart replays the batch."""
        spark = df.sparkSession
        uncommitted_ids = self._logged(spark, "offsets") - self._logged(
            spark, "commits"
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id in uncommitted_ids:
                # Force evaluation to commit the state, as the callback may skip a replayed batch.
                batch.write.format("noop").mode("append").save()
            callback(batch, batch_id)

        return self._start(
            df, df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def publish(
        self, records: DataFrame, sink: TopicSink, topic: str, mode: str = "append"
    ) -> StreamingQuery:
        """Publish every batch of records to a topic."""

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            sink.publish(batch, topic, self.checkpoint, batch_id)

        return self.for_each_batch(records, publish_batch, mode)

    def append(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append the rows to a Parquet table, exactly once."""
        return self._start(df, df.writeStream.format("parquet").option("path", path))

    def _logged(self, spark: SparkSession, log_name: str) -> set[int]:
        """Return the batch IDs in a checkpoint log: started ("offsets") or finished ("commits")."""
        entries = files.glob(spark, self.checkpoint, f"{log_name}/[0-9]*")
        return {int(path.rpartition("/")[2]) for path in entries}

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=interval(self.interval))
        spark = df.sparkSession
        partition_settings = {
            "spark.sql.shuffle.partitions": str(self.partitions(spark))
        }
        with default_settings(spark, STREAM_SETTINGS | partition_settings):
            return writer.option("checkpointLocation", self.checkpoint).start()


def drain_and_stop(query: StreamingQuery) -> None:
    """Wait for an interval-triggered query to process all available input, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def to_batch_callback(callback: Callable[[Row], None]) -> BatchCallback:
    """Wrap a row callback as a batch callback. The row callback runs on the executors."""

    def process_partition(rows: Iterator[Row]) -> None:
        for row in rows:
            callback(row)

    return lambda batch, _: batch.foreachPartition(process_partition)


def deduplicate_stream(df: DataFrame, max_delay: timedelta | None = None) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial
    aggregation first combines them within each task. A row is new if it has only one batch time.
    ``max_delay`` sets a watermark on ``ts``: rows behind it are evicted from state and dropped.
    """
    columns = df.columns
    if max_delay is not None:
        df = df.withWatermark("ts", interval(max_delay))
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .select(columns)
    )
