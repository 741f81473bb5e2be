"""End-to-end sentiment monitoring in one streaming query, for one term or all tracked terms."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, when
from pyspark.sql.streaming import StreamingQuery

from moodline import defaults
from moodline.operators import feed, records
from moodline.operators.matching import (
    TermMatcher,
    filter_scorable_posts,
    filter_tracked_posts,
)
from moodline.operators.scoring import Scorer
from moodline.operators.windows import (
    Windows,
    weighted_mean_by,
    timeline_points,
    window_means,
)
from moodline.session import cached
from moodline.sources import landing
from moodline.sources.archive import Archive
from moodline.sources.tables import BatchLog, KeyedTable
from moodline.sources.topics import TopicSink
from moodline.streaming.revisions import folded
from moodline.streaming.runner import BatchCallback, RunConfig

logger = logging.getLogger(__name__)

POINT_SCHEMA = "ts timestamp, n bigint, sentiment double"
TERM_MEANS_TOPIC = "term_average"


def timeline_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the monitor's timeline table: one point per window, keyed by window end."""
    merge_aggs = {"n": F.sum, "sentiment": weighted_mean_by("n")}
    return KeyedTable(
        spark, f"{run.folder}/timeline", POINT_SCHEMA, ["ts"], merge_aggs, time="ts"
    )


def undated_lines_log(spark: SparkSession, run: RunConfig) -> BatchLog:
    """Return the event-time monitor's dead-letter log of matching lines with no timestamp."""
    return BatchLog(spark, f"{run.folder}/undated", "line_id bigint, payload string")


def log_newest_point(points: DataFrame, batch_id: int) -> None:
    """Log the batch's latest timeline point. This is the monitor's default subscriber."""
    for point in points.orderBy(desc("ts")).head(1):
        logger.info("Batch %d: at %s, %d posts have a mean of %.4f.", batch_id, *point)


def start_monitor(
    lines: DataFrame,
    scorer: Scorer,
    run: RunConfig,
    *,
    term: str = defaults.TERM,
    language: str = defaults.LANGUAGE,
    window: timedelta = defaults.WINDOW,
    slide: timedelta | None = None,
    by_post_time: bool = False,
    subscriber: BatchCallback = log_newest_point,
) -> StreamingQuery:
    """Filter, score and average the raw feed into :func:`timeline_table`.

    Windows use arrival time, or each status's event time if ``by_post_time`` is set. The table is
    the only state, so late data is never dropped. The ``subscriber`` receives the current values of
    each batch's new and updated points at least once. Stopping the query stops the whole pipeline.
    """
    windows = Windows(window, slide)
    time_col = "ts" if by_post_time else "received_at"
    posts = filter_tracked_posts(
        feed.parse_status_texts(lines, dated=by_post_time), term, language
    )

    def update_timeline(batch: DataFrame, batch_id: int) -> None:
        batch_points = timeline_points(
            window_means(scorer.score(batch), windows, time=time_col)
        )
        with folded(
            timeline_table(batch.sparkSession, run), batch_points, batch_id
        ) as points:
            subscriber(points, batch_id)

    def process_event_time_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            undated_lines_log(batch.sparkSession, run).append(
                batch.filter("ts is null"), batch_id
            )
            update_timeline(batch.filter("ts is not null"), batch_id)

    if by_post_time:
        payload = when(isnull("ts"), col("payload")).alias("payload")
        return run.for_each_batch(
            posts.select("ts", "text", "line_id", payload), process_event_time_batch
        )
    return run.for_each_batch(posts.select("received_at", "text"), update_timeline)


def monitor_term_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = defaults.TERM,
    language: str = defaults.LANGUAGE,
    window: timedelta = defaults.WINDOW,
    slide: timedelta | None = None,
    subscriber: BatchCallback = log_newest_point,
    output: str | None = None,
) -> DataFrame:
    """Run the full pipeline on the raw feed and return the term's sentiment timeline."""
    archive = Archive(spark, data_dir)
    run = RunConfig.to_end(spark, output)
    start_monitor(
        archive.stream("status_lines"),
        archive.scorer(),
        run,
        term=term,
        language=language,
        window=window,
        slide=slide,
        subscriber=subscriber,
    ).awaitTermination()
    return timeline_table(spark, run).read()


def sink_callback(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the monitor with a subscriber that upserts into a chart table, and return that table."""
    run = RunConfig.to_end(spark, output)
    chart_table = KeyedTable(spark, f"{run.folder}/chart", POINT_SCHEMA, key=["ts"])
    monitor_term_sentiment(
        spark, data_dir, subscriber=chart_table.upsert, output=run.folder
    )
    return chart_table.read()


def replay_landed_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    json_lines: str | None = None,
    term: str = defaults.TERM,
    language: str = defaults.LANGUAGE,
    window: timedelta = defaults.WINDOW,
    slide: timedelta | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build an event-time timeline from landed feed files, whose lines have no arrival time.

    Lines are read from the ``json_lines`` directory if given, otherwise from the archive. Later
    runs with the same ``output`` are incremental and read only newly landed files.
    """
    archive = Archive(spark, data_dir)
    run = RunConfig.to_end(spark, output)
    start_monitor(
        (
            landing.stream_feed(spark, json_lines)
            if json_lines
            else archive.stream("status_lines")
        ),
        archive.scorer(),
        run,
        term=term,
        language=language,
        window=window,
        slide=slide,
        by_post_time=True,
    ).awaitTermination()
    return timeline_table(spark, run).read()


def _term_means_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    schema = """
        term_id bigint, window_start timestamp, window_end timestamp, n bigint,
        avg_sentiment double"""
    key = ["term_id", "window_start", "window_end"]
    merge_aggs = {"n": F.sum, "avg_sentiment": weighted_mean_by("n")}
    return KeyedTable(
        spark, f"{run.folder}/means", schema, key, merge_aggs, time="window_start"
    )


def start_term_means(
    posts: DataFrame,
    scorer: Scorer,
    matcher: TermMatcher,
    sink: TopicSink,
    run: RunConfig,
    *,
    topic: str = TERM_MEANS_TOPIC,
    window: timedelta = defaults.WINDOW,
) -> StreamingQuery:
    """Publish the window means of all terms, keyed by term_id. Each post is scored once."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        batch_means = window_means(
            matcher.match(batch, scorer.score), Windows(window), ["term_id"]
        )
        with folded(
            _term_means_table(batch.sparkSession, run), batch_means, batch_id
        ) as means:
            mean_records = records.to_mean_records(means, key=col("term_id"))
            sink.publish(mean_records, topic, run.checkpoint, batch_id)

    return run.for_each_batch(
        filter_scorable_posts(posts, "ts").select("ts", "text"), publish_batch
    )


def stream_term_means(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = defaults.WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Run one monitor for all tracked terms and return the published means."""
    archive = Archive(spark, data_dir)
    run = RunConfig.to_end(spark, output)
    posts = archive.stream("posts")
    sink = run.topics(spark)
    start_term_means(
        posts, archive.scorer(), archive.matcher(), sink, run, window=window
    ).awaitTermination()
    term_id = col("msg_key").cast("long").alias("term_id")
    published = records.read_latest_means(sink.read(TERM_MEANS_TOPIC))
    return published.select(term_id, "window_start", "window_end", "n", "avg_sentiment")
