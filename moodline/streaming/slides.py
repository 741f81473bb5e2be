"""Publish one final mean per slide, assigning scores to windows by arrival time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from moodline import defaults
from moodline.functions import codecs
from moodline.functions.clock import floor_time, to_microseconds, shift_timestamp
from moodline.operators import records
from moodline.operators.ordered import RunningTotal, running_totals
from moodline.operators.windows import (
    Windows,
    explode_to_following_buckets,
    pooled_count_and_mean,
    timeline_points,
)
from moodline.session import cached
from moodline.sources.archive import Archive
from moodline.sources.tables import BatchLog, KeyedTable
from moodline.sources.topics import StartPosition, TopicSink, TopicSource
from moodline.streaming.revisions import unseen
from moodline.streaming.runner import RunConfig

MAX_IDLE = timedelta(minutes=1)

_PARTITION_KEYS = ["topic", "partition_no"]

# Totals per partition and arrival-time pane. Windows ending in (since, until] are ready to publish.
_PANE_SCHEMA = """
    topic string, partition_no bigint, pane bigint, n bigint, total double,
    since bigint, until bigint"""

# An epoch-microsecond value earlier than any timestamp.
_MIN_TIME_SENTINEL = -(2**62)


def slide_points_log(spark: SparkSession, run: RunConfig) -> BatchLog:
    """Return the timeline log: one point per published mean, timestamped at the window end."""
    return BatchLog(spark, f"{run.folder}/timeline", "ts timestamp, sentiment double")


@dataclass
class SlidePublisher:
    """Consumes batches of records and publishes each window once, when it is complete.

    A record's arrival time is the maximum ts in its partition up to its offset. A record that
    falls in an already published window counts toward the first open one, so no score is dropped.

    Batch ``b`` is step ``2b``; the end-of-input flush after it is step ``2b + 1``. Each step
    persists its ready windows before publishing, so crash recovery publishes those same windows.
    """

    spark: SparkSession
    sink: TopicSink
    run: RunConfig
    topic: str
    windows: Windows
    max_idle: timedelta = MAX_IDLE

    def __post_init__(self) -> None:
        schema = """
            topic string, partition_no bigint, msg_offset bigint, ts timestamp, sentiment double,
            step bigint"""
        key = [*records.RECORD_ID, "ts"]
        self._seen = KeyedTable(
            self.spark, f"{self.run.folder}/seen", schema, key, time="ts"
        )
        self._panes = BatchLog(self.spark, f"{self.run.folder}/panes", _PANE_SCHEMA)
        self._settled = self._panes.last_batch()
        self._publish_due()

    def start(self, stream: DataFrame, in_order: bool) -> StreamingQuery:
        """Consume records, publishing incrementally if partitions arrive ``in_order`` by offset."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            step = 2 * batch_id
            with unseen(self._seen, batch.withColumn("step", lit(step)), step):
                if in_order:
                    self._settle(step, at_end=False)

        score = codecs.parse_number(col("msg_value")).alias("sentiment")
        return self.run.for_each_batch(
            stream.select(*records.RECORD_ID, "ts", score), process_batch
        )

    def finish(self) -> None:
        """Publish the remaining open windows after the query has terminated."""
        self._settle(2 * self.run.last_batch(self.spark) + 1, at_end=True)

    def _settle(self, step: int, at_end: bool) -> None:
        if step <= self._settled:
            return
        slide = to_microseconds(self.windows.step)
        length = to_microseconds(self.windows.length)
        previous_panes = self._panes.read(self._settled)
        (since,) = previous_panes.select("until").first() or (_MIN_TIME_SENTINEL,)
        open_panes = previous_panes.filter(col("pane") + length > since).drop(
            "since", "until"
        )

        with cached(self._with_arrivals(open_panes, step, since)) as panes:
            partition_watermarks = panes.groupBy(_PARTITION_KEYS).agg(
                F.max("pane").alias("clock")
            )
            min_watermark, max_watermark = partition_watermarks.agg(
                F.min("clock"), F.max("clock")
            ).first()
            if max_watermark is None:
                return
            global_watermark = max(
                min_watermark,
                (max_watermark - to_microseconds(self.max_idle)) // slide * slide,
            )
            until = max(max_watermark + length if at_end else global_watermark, since)
            publish_bounds = {"since": lit(since), "until": lit(until)}
            self._panes.append(panes.withColumns(publish_bounds), step)
        self._settled = step
        self._publish_due()

    def _with_arrivals(self, panes: DataFrame, step: int, since: int) -> DataFrame:
        is_new = col("step") > self._settled
        new_records = self._seen.read(
            before=step + 1, only=lambda stored: stored.filter(is_new)
        )
        event_time_pane = unix_micros(floor_time("ts", self.windows.step))
        arrivals = new_records.select(
            *_PARTITION_KEYS,
            greatest(event_time_pane, lit(since)).alias("pane"),
            col("sentiment").isNotNull().cast("long").alias("n"),
            col("sentiment").alias("total"),
            "msg_offset",
        )
        # Stored panes have a null offset, so they sort first and seed their partition's watermark.
        rows = panes.unionByName(arrivals, allowMissingColumns=True)
        watermark_agg = {"clock": RunningTotal("max", col("pane"))}
        return (
            running_totals(rows, _PARTITION_KEYS, ["msg_offset", "pane"], watermark_agg)
            .groupBy(*_PARTITION_KEYS, greatest("pane", "clock").alias("pane"))
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        )

    def _publish_due(self) -> None:
        step = self._settled
        timeline = slide_points_log(self.spark, self.run)
        if step < 0 or timeline.has(step):
            return
        first_window_end = shift_timestamp(timestamp_micros("pane"), self.windows.step)
        panes = (
            self._panes.read(step)
            .filter("n > 0")
            .withColumn("window_end", first_window_end)
        )
        means = (
            explode_to_following_buckets(
                panes, "window_end", self.windows.step, self.windows.n_panes - 1
            )
            .filter(unix_micros("window_end").between(col("since") + 1, col("until")))
            .groupBy("window_end")
            .agg(*pooled_count_and_mean())
            .withColumn(
                "window_start", shift_timestamp("window_end", -self.windows.length)
            )
        )
        with cached(means):
            mean_records = records.to_mean_records(means, key=lit(self.topic))
            self.sink.publish(mean_records, self.topic, self.run.checkpoint, step)
            timeline.append(timeline_points(means), step)


def start_slides(
    source: TopicSource,
    sink: TopicSink,
    run: RunConfig,
    *,
    source_topics: str | Sequence[str] = defaults.SCORE_TOPIC,
    target_topic: str = defaults.AVERAGE_TOPIC,
    window: timedelta = defaults.WINDOW,
    slide: timedelta | None = None,
    max_idle: timedelta = MAX_IDLE,
    unordered: bool = False,
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Publish and record each window's mean once, when all partition watermarks pass its end.

    A partition lagging the latest by more than ``max_idle`` does not delay any window. Without a
    trigger interval, this blocks until the input ends and also publishes the open windows. If the
    input is ``unordered``, no window is known to be complete until the input ends.
    """
    if unordered and run.interval is not None:
        raise ValueError(
            "Windows over unordered input are complete only in a run that ends."
        )
    stream = source.subscribe(source_topics, run.checkpoint, start)
    windows = Windows(window, slide)
    publisher = SlidePublisher(
        stream.sparkSession, sink, run, target_topic, windows, max_idle
    )
    query = publisher.start(stream, in_order=not unordered)
    if run.interval is None:
        query.awaitTermination()
        publisher.finish()
    return query


def publish_once_per_slide(
    spark: SparkSession,
    data_dir: str,
    *,
    source_topics: Sequence[str] = (defaults.SCORE_TOPIC,),
    target_topic: str = defaults.AVERAGE_TOPIC,
    window: timedelta = defaults.WINDOW,
    slide: timedelta | None = None,
    files_in_order: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Publish one final mean per slide by arrival time, and return all published means.

    Windows are published incrementally if the log's files were written in offset order. Otherwise
    any unread file may contribute to any window, so publishing waits until all files are read.
    """
    run = RunConfig.to_end(spark, output)
    start_slides(
        Archive(spark, data_dir).log("score_messages"),
        run.topics(spark),
        run,
        source_topics=source_topics,
        target_topic=target_topic,
        window=window,
        slide=slide,
        unordered=not files_in_order,
    )
    published = records.read_means(run.topics(spark).read(target_topic))
    return published.select("window_start", "window_end", "n", "avg_sentiment")
