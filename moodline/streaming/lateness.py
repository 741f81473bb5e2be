"""Windowed aggregation with a grace period and a side table for late posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if
from pyspark.sql.streaming import StreamingQuery

from moodline import defaults
from moodline.functions.clock import floor_time, shift_timestamp
from moodline.operators.matching import filter_scorable_posts, filter_tracked_posts
from moodline.operators.scoring import Scorer
from moodline.operators.windows import weighted_mean_by
from moodline.session import cached
from moodline.sources import schemas
from moodline.sources.archive import Archive
from moodline.sources.tables import BatchLog, KeyedTable
from moodline.streaming.runner import RunConfig


def routed_windows_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of on-time count, late count and on-time mean sentiment per window."""
    schema = """
        window_start timestamp, window_end timestamp, n_on_time bigint, n_late bigint,
        avg_sentiment double"""
    key = ["window_start", "window_end"]
    aggregates = {
        "n_on_time": F.sum,
        "n_late": F.sum,
        "avg_sentiment": weighted_mean_by("n_on_time"),
    }
    return KeyedTable(spark, f"{run.folder}/timeline", schema, key, aggregates)


def late_posts_log(spark: SparkSession, run: RunConfig) -> BatchLog:
    """Return the side table of posts that arrived after their window had closed."""
    return BatchLog(
        spark, f"{run.folder}/late", f"{schemas.POST_SCHEMA}, window_end timestamp"
    )


def start_late_routing(
    posts: DataFrame,
    scorer: Scorer,
    run: RunConfig,
    *,
    grace: timedelta,
    term: str = defaults.TERM,
    window: timedelta = defaults.WINDOW,
) -> StreamingQuery:
    """Close each window ``grace`` after its end, and route later arrivals to the side table.

    Lateness depends only on a post's event time and ingestion time, so a replay routes it the
    same way as the live run. A watermark would depend on read order and silently drop late posts.
    """
    spark = posts.sparkSession
    is_late = col("is_late")
    flagged_posts = (
        filter_tracked_posts(filter_scorable_posts(posts, "ts"), term)
        .withColumn("window_start", floor_time("ts", window))
        .withColumn("window_end", shift_timestamp("window_start", window))
        .withColumn(
            "is_late", col("received_at") > shift_timestamp("window_end", grace)
        )
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            late_posts_log(spark, run).append(batch.filter(is_late), batch_id)
            totals = (
                scorer.score(batch, only=~is_late)
                .groupBy("window_start", "window_end")
                .agg(
                    count_if(~is_late).alias("n_on_time"),
                    count_if(is_late).alias("n_late"),
                    avg("sentiment").alias("avg_sentiment"),
                )
            )
            routed_windows_table(spark, run).upsert(totals, batch_id)

    return run.for_each_batch(flagged_posts, route_batch)


def stream_late_routing(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = defaults.TERM,
    grace: timedelta = timedelta(seconds=10),
    output: str | None = None,
) -> DataFrame:
    """Average on-time posts, route late posts to the side table, and return the timeline."""
    archive = Archive(spark, data_dir)
    run = RunConfig.to_end(spark, output)
    posts = archive.stream("posts")
    start_late_routing(
        posts, archive.scorer(), run, grace=grace, term=term
    ).awaitTermination()
    return routed_windows_table(spark, run).read()
