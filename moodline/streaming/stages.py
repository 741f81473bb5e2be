"""A monitor's streaming stages, run as independent services connected by topics.

feed -> ingest -> texts -> scoring -> scores -> averaging -> means -> delivery, timeline or chart
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from moodline import defaults
from moodline.functions import codecs
from moodline.operators import feed, records
from moodline.operators.matching import filter_tracked_posts
from moodline.operators.scoring import Scorer
from moodline.operators.windows import DEFAULT_WINDOWS, Windows, window_means
from moodline.sources.tables import KeyedTable
from moodline.sources.topics import StartPosition, TopicSink, TopicSource
from moodline.streaming.runner import BatchCallback, RunConfig


def start_ingest(
    lines: DataFrame,
    sink: TopicSink,
    run: RunConfig,
    *,
    term: str = defaults.TERM,
    language: str = defaults.LANGUAGE,
    topic: str = defaults.TEXT_TOPIC,
    charset: str = defaults.CHARSET,
) -> StreamingQuery:
    """Publish the text of each status matching the term, without a key. Other lines are skipped."""
    posts = filter_tracked_posts(feed.parse_status_texts(lines), term, language)
    headers = {"line_id": col("line_id")}
    texts = records.to_records(
        posts, col("text"), "received_at", headers, charset=charset
    )
    return run.publish(texts, sink, topic)


def start_scoring(
    source: TopicSource,
    sink: TopicSink,
    scorer: Scorer,
    run: RunConfig,
    *,
    source_topic: str = defaults.TEXT_TOPIC,
    target_topic: str = defaults.SCORE_TOPIC,
    charset: str = defaults.CHARSET,
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Publish the sentiment of every text as a decimal string. Undecodable records are skipped."""
    headers = {
        "source_partition": col("partition_no"),
        "source_offset": col("msg_offset"),
    }
    value = codecs.format_number(col("sentiment"))

    def score_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        scores = records.to_records(scorer.score(batch_df), value, "ts", headers)
        sink.publish(scores, target_topic, run.checkpoint, batch_id)

    texts = records.texts(
        source.subscribe(source_topic, run.checkpoint, start), charset
    )
    return run.for_each_batch(texts, score_and_publish)


def start_averaging(
    source: TopicSource,
    sink: TopicSink,
    run: RunConfig,
    *,
    source_topics: str | Sequence[str] = defaults.SCORE_TOPIC,
    target_topic: str = defaults.AVERAGE_TOPIC,
    windows: Windows = DEFAULT_WINDOWS,
    by_wall_clock: bool = False,
    final_only: bool = False,
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Publish the average score of each window, keyed by the target topic name.

    A window is republished whenever a batch updates it, superseding its earlier records. With
    ``final_only`` it is published once, after the ``max_delay`` watermark reaches the window end.

    Windows use event time (ts), or processing time if ``by_wall_clock`` is set; see
    :func:`average_by_wall_clock`.
    """
    stream = source.subscribe(source_topics, run.checkpoint, start)
    if by_wall_clock:
        return average_by_wall_clock(stream, sink, run, target_topic, windows)
    if final_only and windows.max_delay is None:
        raise ValueError("Windows become final only if they have a max_delay.")
    means = window_means(records.parse_valid_scores(stream), windows)
    mean_records = records.to_mean_records(means, key=lit(target_topic))
    return run.publish(
        mean_records, sink, target_topic, mode="append" if final_only else "update"
    )


def average_by_wall_clock(
    stream: DataFrame, sink: TopicSink, run: RunConfig, topic: str, windows: Windows
) -> StreamingQuery:
    """Publish average scores windowed by the processing time of each micro-batch.

    At most one batch runs per slide interval, so tumbling windows are published exactly once.
    Records are never late, and a window's state is evicted once a later window has a score.
    """
    scores = records.parse_valid_scores(stream).withColumn("ts", current_timestamp())
    means = window_means(scores, replace(windows, max_delay=timedelta(0)))
    slide_seconds = windows.step.total_seconds()

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        slide_end = (time.time() // slide_seconds + 1) * slide_seconds
        sink.publish(batch_df, topic, run.checkpoint, batch_id)
        time.sleep(max(slide_end - time.time(), 0))

    return run.for_each_batch(
        records.to_mean_records(means, key=lit(topic)), publish, "update"
    )


def start_delivery(
    source: TopicSource,
    callback: BatchCallback,
    run: RunConfig,
    *,
    topic: str = defaults.AVERAGE_TOPIC,
    charset: str = defaults.CHARSET,
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Pass a topic's decoded, unvalidated ``message`` values to a callback as they arrive.

    The callback runs per batch; use :func:`moodline.streaming.runner.to_batch_callback` to adapt a
    per-record callback. If the callback fails, the job fails and redelivers the batch on restart.
    """
    texts = records.texts(source.subscribe(topic, run.checkpoint, start), charset)
    return run.for_each_batch(texts.withColumnRenamed("text", "message"), callback)


def start_timeline(
    source: TopicSource,
    run: RunConfig,
    *,
    topic: str = defaults.AVERAGE_TOPIC,
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Append each published average exactly once to the table read by :func:`read_points`."""
    points = records.parse_valid_scores(source.subscribe(topic, run.checkpoint, start))
    return run.append(points.select("ts", "sentiment"), f"{run.folder}/points")


def read_points(spark: SparkSession, run: RunConfig) -> DataFrame:
    """Read the (ts, sentiment) points for the live chart."""
    return spark.read.schema("ts timestamp, sentiment double").parquet(
        f"{run.folder}/points"
    )


def chart_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the keyed table that holds the latest published point for each window."""
    schema = "ts timestamp, sentiment double, msg_offset bigint"
    return KeyedTable(
        spark, f"{run.folder}/chart", schema, ["ts"], newest_by=["msg_offset"]
    )


def start_chart(
    source: TopicSource,
    run: RunConfig,
    *,
    topic: str = defaults.AVERAGE_TOPIC,
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Upsert averages into :func:`chart_table` so that corrections replace earlier values."""
    points = records.parse_valid_scores(source.subscribe(topic, run.checkpoint, start))
    return run.for_each_batch(points, chart_table(points.sparkSession, run).merge)
