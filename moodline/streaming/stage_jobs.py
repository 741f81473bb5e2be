"""Run a monitor's streaming stages over an archive until all input is processed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodline import defaults
from moodline.functions import codecs
from moodline.operators import records
from moodline.operators.windows import Windows
from moodline.session import work_folder
from moodline.sources.archive import Archive
from moodline.sources.tables import BatchLog
from moodline.sources.topics import StartPosition
from moodline.streaming import stages
from moodline.streaming.restarts import read_score_backlog
from moodline.streaming.runner import RunConfig, drain_and_stop

DELIVERY_SCHEMA = "partition_no bigint, msg_offset bigint, ts timestamp, message string"


def _capture_stream(stream: DataFrame, run: RunConfig) -> DataFrame:
    path = f"{run.folder}/captured"
    run.append(stream, path).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def ingest_tracked_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = defaults.TERM,
    language: str = defaults.LANGUAGE,
    topic: str = defaults.TEXT_TOPIC,
    charset: str = defaults.CHARSET,
    output: str | None = None,
) -> DataFrame:
    """Publish raw feed posts that match the term to a topic and return the topic's records."""
    lines = Archive(spark, data_dir).stream("status_lines")
    run = RunConfig.to_end(spark, output)
    sink = run.topics(spark)
    stages.start_ingest(
        lines, sink, run, term=term, language=language, topic=topic, charset=charset
    ).awaitTermination()
    line_id = records.get_int_header("line_id").alias("line_id")
    return sink.read(topic).select(line_id, "topic", "ts", "msg_key", "msg_value")


def source_text(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = defaults.TEXT_TOPIC,
    charset: str = defaults.CHARSET,
    output: str | None = None,
) -> DataFrame:
    """Consume a text topic into a table that matches the scoring stage's input."""
    run = RunConfig.to_end(spark, output)
    stream = (
        Archive(spark, data_dir).log("text_messages").subscribe(topic, run.checkpoint)
    )
    return _capture_stream(records.texts(stream, charset), run)


def score_text_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    source_topic: str = defaults.TEXT_TOPIC,
    target_topic: str = defaults.SCORE_TOPIC,
    charset: str = defaults.CHARSET,
    output: str | None = None,
) -> DataFrame:
    """Score a text topic, publish the sentiment scores and return the target topic's records."""
    archive = Archive(spark, data_dir)
    run = RunConfig.to_end(spark, output)
    sink = run.topics(spark)
    stages.start_scoring(
        archive.log("text_messages"),
        sink,
        archive.scorer(),
        run,
        source_topic=source_topic,
        target_topic=target_topic,
        charset=charset,
    ).awaitTermination()
    return sink.read(target_topic).select(
        *[
            records.get_int_header(name).alias(name)
            for name in ("source_partition", "source_offset")
        ],
        "ts",
        "topic",
        "msg_key",
        codecs.as_number(col("msg_value")).alias("sentiment"),
    )


def source_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Sequence[str] = (f"{defaults.SCORE_TOPIC}*",),
    start: StartPosition = datetime(2024, 2, 29, tzinfo=UTC),
    output: str | None = None,
) -> DataFrame:
    """Subscribe to score topics from a start position and return all consumed records."""
    run = RunConfig.to_end(spark, output)
    stream = (
        Archive(spark, data_dir)
        .log("score_messages")
        .subscribe(topics, run.checkpoint, start)
    )
    score = codecs.parse_number(col("msg_value")).alias("score")
    return _capture_stream(stream.select(*records.RECORD_ID, "ts", score), run)


def publish_rolling_average(
    spark: SparkSession,
    data_dir: str,
    *,
    source_topics: Sequence[str] = (defaults.SCORE_TOPIC,),
    target_topic: str = defaults.AVERAGE_TOPIC,
    window: timedelta = defaults.WINDOW,
    slide: timedelta | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish windowed average scores to a topic and return the latest record for each window."""
    source = Archive(spark, data_dir).log("score_messages")
    run = RunConfig.to_end(spark, output)
    sink = run.topics(spark)
    windows = Windows(window, slide)
    stages.start_averaging(
        source,
        sink,
        run,
        source_topics=source_topics,
        target_topic=target_topic,
        windows=windows,
    ).awaitTermination()
    return records.read_latest_means(sink.read(target_topic)).drop("n")


def wall_clock_rolling_average(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = defaults.WINDOW,
    n_batches: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Publish the average score once per processing-time window.

    Use this for records without a usable event time; their ts is ignored. The log is consumed over
    at least ``n_batches`` windows. Returns every published average. Window timestamps reflect when
    the job ran, and ``n`` sums to the total number of scores.
    """
    run = RunConfig(output or work_folder(spark, "stream"), interval=window)
    stream = read_score_backlog(Archive(spark, data_dir), run, n_batches)
    sink = run.topics(spark)
    topic = defaults.AVERAGE_TOPIC
    drain_and_stop(
        stages.average_by_wall_clock(stream, sink, run, topic, Windows(window))
    )
    return records.read_means(sink.read(topic)).drop("msg_offset")


def source_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Sequence[str] = (f"{defaults.AVERAGE_TOPIC}*",),
    output: str | None = None,
) -> DataFrame:
    """Consume the valid averages from all monitors into a table."""
    run = RunConfig.to_end(spark, output)
    stream = (
        Archive(spark, data_dir)
        .log("average_messages")
        .subscribe(topics, run.checkpoint)
    )
    return _capture_stream(records.parse_valid_scores(stream), run)


def deliver_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = defaults.AVERAGE_TOPIC,
    charset: str = defaults.CHARSET,
    output: str | None = None,
) -> DataFrame:
    """Deliver averages to a subscriber that logs each batch and return the logged messages."""
    source = Archive(spark, data_dir).log("average_messages")
    run = RunConfig.to_end(spark, output)
    batch_log = BatchLog(spark, f"{run.folder}/inbox", DELIVERY_SCHEMA)
    query = stages.start_delivery(
        source, batch_log.append, run, topic=topic, charset=charset
    )
    query.awaitTermination()
    return batch_log.read()


def append_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = defaults.AVERAGE_TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Append published averages to the live chart's backing table and return that table."""
    source = Archive(spark, data_dir).log("average_messages")
    run = RunConfig.to_end(spark, output)
    stages.start_timeline(source, run, topic=topic).awaitTermination()
    return stages.read_points(spark, run)


def monitor_through_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = defaults.TERM,
    output: str | None = None,
) -> DataFrame:
    """Run all four stages in sequence, connected by topics, and return the chart table.

    The result has one point per window and matches the single-job pipeline regardless of batching.
    """
    archive = Archive(spark, data_dir)
    pipeline_run = RunConfig.to_end(spark, output)
    topics = pipeline_run.topics(spark)

    def make_run(stage: str) -> RunConfig:
        return RunConfig.to_end(spark, f"{pipeline_run.folder}/{stage}")

    lines = archive.stream("status_lines")
    stages.start_ingest(lines, topics, make_run("ingest"), term=term).awaitTermination()
    stages.start_scoring(
        topics, topics, archive.scorer(), make_run("scoring")
    ).awaitTermination()
    stages.start_averaging(topics, topics, make_run("averaging")).awaitTermination()
    stages.start_chart(topics, make_run("chart")).awaitTermination()
    return stages.chart_table(spark, make_run("chart")).read().drop("msg_offset")
