"""Backfill a monitor's timeline and topics from stored data."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, lit, struct

from moodline import defaults
from moodline.functions import codecs
from moodline.functions.clock import utc_day
from moodline.operators import records, timelines
from moodline.operators.matching import filter_tracked_posts
from moodline.operators.windows import Windows, timeline_points, window_means
from moodline.session import materialize, work_folder
from moodline.sources import schemas
from moodline.sources.archive import Archive
from moodline.sources.tables import PartitionedTable
from moodline.sources.topics import FolderTopics

TIMELINE_SCHEMA = "ts timestamp, utc_day date, n bigint, sentiment double"

LOADED_WINDOWS_SCHEMA = """
    window_start timestamp, utc_day date, n bigint, total double, n_loads int, last_load date,
    shares array<struct<load_day: date, n: bigint, total: double>>"""


def daily_timeline(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the timeline table, partitioned by the UTC date of each window's start."""
    return PartitionedTable(spark, f"{folder}/timeline", TIMELINE_SCHEMA, "utc_day")


def undated_posts(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of matching posts without an event time, partitioned by arrival date."""
    schema = f"{schemas.POST_SCHEMA}, received_day date"
    return PartitionedTable(spark, f"{folder}/undated", schema, "received_day")


def _overwrite_daily_partitions(means: DataFrame, folder: str) -> DataFrame:
    table = daily_timeline(means.sparkSession, folder)
    table.replace(timeline_points(means, utc_day("window_start").alias("utc_day")))
    return table.read()


def backfill_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = defaults.TERM,
    language: str = defaults.LANGUAGE,
    window: timedelta = defaults.WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Rebuild a term's timeline from archived posts by event time, and return the table.

    Only the daily partitions that the archive covers are overwritten. Matching posts without an
    event time are written to :func:`undated_posts`.
    """
    archive = Archive(spark, data_dir)
    output = output or work_folder(spark, "backfill")
    undated = filter_tracked_posts(
        archive.table("posts").filter("ts is null"), term, language
    )
    undated_posts(spark, output).replace(
        undated.withColumn("received_day", utc_day("received_at"))
    )
    dated = filter_tracked_posts(
        archive.texts().filter("ts is not null"), term, language
    )
    return _overwrite_daily_partitions(
        window_means(archive.scorer().score(dated), Windows(window)), output
    )


def sink_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = defaults.SCORE_TOPIC,
    window: timedelta = defaults.WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the timeline table from the score log, for days whose posts are no longer stored."""
    scores = records.parse_valid_scores(
        Archive(spark, data_dir).log("score_messages").read(topic)
    )
    return _overwrite_daily_partitions(
        window_means(scores, Windows(window)), output or work_folder(spark, "days")
    )


def _scored_tracked_posts(archive: Archive, term: str) -> DataFrame:
    return archive.scorer().score(
        filter_tracked_posts(archive.english_posts("ts"), term)
    )


def arrival_vs_event_means(
    spark: SparkSession, data_dir: str, *, term: str = defaults.TERM
) -> DataFrame:
    """Compare a term's timeline by arrival time with its timeline by event time."""
    return timelines.means_by_event_and_arrival_time(
        _scored_tracked_posts(Archive(spark, data_dir), term)
    )


def _load_name(load_day: date, n_posts: int) -> str:
    return f"{load_day.isoformat()}_{n_posts}"


def merge_load(
    table: PartitionedTable, windows: DataFrame, load_day: date, load_name: str
) -> None:
    """Upsert one load's window totals into the table, rewriting only the affected partitions.

    Each window stores its totals per load, so reprocessing a load that has grown replaces its
    previous totals. The write is atomic.
    """
    updates = windows.select(
        "window_start",
        utc_day("window_start").alias("utc_day"),
        lit(load_day).alias("load_day"),
        "n",
        "total",
    )
    merged = (
        table.read()
        .filter(col("utc_day").isin(_distinct_days(updates, "utc_day")))
        .select("window_start", "utc_day", inline("shares"))
        .filter(col("load_day") != load_day)
        .unionByName(updates)
        .groupBy("window_start", "utc_day")
        .agg(
            *[F.sum(column).alias(column) for column in ("n", "total")],
            count("*").cast("int").alias("n_loads"),
            F.max("load_day").alias("last_load"),
            collect_list(struct("load_day", "n", "total")).alias("shares"),
        )
    )
    table.replace(merged, load_name)


def _distinct_days(df: DataFrame, column: str) -> list[date]:
    return sorted(row[column] for row in df.select(column).distinct().collect())


def upsert_late_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = defaults.TERM,
    output: str | None = None,
) -> DataFrame:
    """Upsert daily loads, including late-arriving posts, into a timeline table and return it.

    A load is the posts that arrived on one UTC day, identified by that date and their count. The
    job can therefore run at any time of day: committed loads are not rescored, and those that are
    new or have grown are scored in one pass and merged in date order.
    """
    archive = Archive(spark, data_dir)
    folder = output or work_folder(spark, "loads")
    table = PartitionedTable(spark, folder, LOADED_WINDOWS_SCHEMA, "utc_day")
    load_day = col("load_day")
    committed = table.loads()
    counts = archive.table("posts").groupBy(utc_day("received_at")).count().collect()
    pending = {
        day: name
        for day, n in sorted(counts)
        if (name := _load_name(day, n)) not in committed
    }
    posts = (
        filter_tracked_posts(archive.english_posts("ts"), term)
        .withColumn("load_day", utc_day("received_at"))
        .filter(load_day.isin(list(pending)))
    )
    windows = materialize(
        window_means(archive.scorer().score(posts), keys=["load_day"])
    )
    for day, name in pending.items():
        merge_load(table, windows.filter(load_day == day), day, name)
    mean = (col("total") / col("n")).alias("avg_sentiment")
    return table.read().select("window_start", "n", mean, "n_loads", "last_load")


def _open_topics(spark: SparkSession, output: str | None) -> FolderTopics:
    return FolderTopics(spark, output or work_folder(spark, "topics"))


def _publish_missing_records(
    topics: FolderTopics, topic: str, missing: DataFrame
) -> DataFrame:
    topics.publish(missing, topic, producer=f"backfill-{uuid.uuid4()}")
    return topics.read(topic)


def _publish_missing_posts(
    posts: DataFrame, topic: str, output: str | None
) -> DataFrame:
    """Publish the (post_id, ts, value) rows missing from the topic, and return all its records."""
    topics = _open_topics(posts.sparkSession, output)
    post_id = records.get_int_header("post_id")
    posts = posts.toDF("post_id", "ts", "value")
    existing = topics.read(topic).select(post_id, "ts", col("msg_value").cast("string"))
    missing = posts if existing.isEmpty() else posts.exceptAll(existing)
    new_records = records.to_records(
        missing, col("value"), "ts", {"post_id": col("post_id")}
    )
    all_records = _publish_missing_records(topics, topic, new_records)
    return all_records.select(
        post_id.alias("post_id"), "topic", "ts", "msg_key", "msg_value"
    )


def sink_text(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = defaults.TERM,
    topic: str = defaults.TEXT_TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Backfill the text topic from archived posts that match a term, and return its records."""
    posts = filter_tracked_posts(Archive(spark, data_dir).table("posts"), term)
    return _publish_missing_posts(
        posts.select("post_id", "received_at", "text"), topic, output
    )


def sink_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = defaults.TERM,
    topic: str = defaults.SCORE_TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Backfill the score topic from a term's posts with an event time, and return its records."""
    posts = _scored_tracked_posts(Archive(spark, data_dir), term)
    value = codecs.format_number(col("sentiment"))
    all_records = _publish_missing_posts(
        posts.select("post_id", "ts", value), topic, output
    )
    return all_records.withColumn("sentiment", codecs.as_number(col("msg_value"))).drop(
        "msg_value"
    )


def sink_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    source_topic: str = defaults.SCORE_TOPIC,
    topic: str = defaults.AVERAGE_TOPIC,
    window: timedelta = defaults.WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Backfill the averages topic from the score log, and return its latest means.

    Only windows that are missing from the topic, or whose count or mean differs, are published.
    """
    topics = _open_topics(spark, output)
    scores = records.parse_valid_scores(
        Archive(spark, data_dir).log("score_messages").read(source_topic)
    )
    means = window_means(scores, Windows(window))
    existing = records.read_latest_means(topics.read(topic))
    join_cond = [
        means[name] == existing[name] for name in ("window_start", "window_end", "n")
    ]
    # Compare with a tolerance, since floating-point means depend on summation order.
    join_cond.append(F.abs(means.avg_sentiment - existing.avg_sentiment) < 1e-12)
    new_records = records.to_mean_records(
        means.join(existing, join_cond, "anti"), key=lit(topic)
    )
    return records.read_latest_means(
        _publish_missing_records(topics, topic, new_records)
    )
