"""A live leaderboard of the hashtags with the most negative posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.valence import polarity
from moodline.operators.hashtags import score_tagged, explode_tags
from moodline.operators.matching import filter_scorable_posts
from moodline.operators.ordered import top_k
from moodline.operators.scoring import Scorer
from moodline.operators.windows import (
    Windows,
    count_and_total,
    explode_to_following_buckets,
    pooled_count_and_mean,
)
from moodline.session import cached
from moodline.sources.archive import Archive
from moodline.sources.tables import KeyedTable
from moodline.streaming.revisions import AffectedRanges
from moodline.streaming.runner import RunConfig


def leaderboard_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of ranked tags per window.

    New posts never shrink a leaderboard, so upserting by rank leaves no stale rows.
    """
    schema = """
        window_end timestamp, place int, tag string, n bigint, n_negative bigint,
        avg_sentiment double"""
    key = ["window_end", "place"]
    return KeyedTable(
        spark, f"{run.folder}/leaderboard", schema, key, time="window_end"
    )


def _panes_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of totals per tag and pane, keyed by the end of the pane's first window."""
    schema = (
        "window_end timestamp, tag string, n bigint, total double, n_negative bigint"
    )
    key = ["window_end", "tag"]
    aggregates = dict.fromkeys(["n", "total", "n_negative"], F.sum)
    return KeyedTable(
        spark, f"{run.folder}/panes", schema, key, aggregates, time="window_end"
    )


def start_leaderboard(
    posts: DataFrame, scorer: Scorer, run: RunConfig, *, windows: Windows, k: int
) -> StreamingQuery:
    """Start a query that maintains :func:`leaderboard_table`.

    Counts never decrease, so a window's new top ``k`` can only come from its previous top ``k``
    and the tags updated by the batch. Only the updated tags are re-aggregated.
    """
    is_negative = polarity(col("compound")) < 0
    key_cols = ["window_end", "tag"]
    overlap = windows.length - windows.step

    def explode_to_windows(panes: DataFrame) -> DataFrame:
        return explode_to_following_buckets(
            panes, "window_end", windows.step, windows.n_panes - 1
        )

    def update_leaderboard(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        panes = _panes_table(spark, run)
        leaderboard = leaderboard_table(spark, run)
        batch_totals = (
            explode_tags(score_tagged(batch, scorer))
            .groupBy(windows.first_end("ts"), "tag")
            .agg(*count_and_total(), count_if(is_negative).alias("n_negative"))
        )
        with cached(batch_totals):
            previous_totals = panes.read(
                batch_id,
                AffectedRanges(batch_totals, "window_end").near(["tag"], overlap),
            )
            panes.upsert(batch_totals, batch_id)
            updated_keys = explode_to_windows(batch_totals).select(key_cols)
            updated_totals = (
                explode_to_windows(batch_totals.unionByName(previous_totals))
                .join(updated_keys, key_cols, "semi")
                .groupBy(key_cols)
                .agg(F.sum("n_negative").alias("n_negative"), *pooled_count_and_mean())
                .filter(col("n_negative") > 0)
            )
            previous_top_k = leaderboard.read(
                batch_id,
                AffectedRanges(updated_keys, "window_end").same(["window_end"]),
            )
            candidates = updated_totals.unionByName(
                previous_top_k.drop("place").join(updated_keys, key_cols, "anti")
            )
            leaderboard.upsert(
                top_k(candidates, ["window_end"], [desc("n_negative"), "tag"], k),
                batch_id,
            )

    return run.for_each_batch(
        filter_scorable_posts(posts, "ts").select("ts", "text"), update_leaderboard
    )


def stream_negative_hashtags(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
    k: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Return the top ``k`` hashtags by negative post count in each sliding window."""
    archive = Archive(spark, data_dir)
    run = RunConfig.to_end(spark, output)
    posts = archive.stream("posts")
    windows = Windows(window, slide)
    start_leaderboard(
        posts, archive.scorer(), run, windows=windows, k=k
    ).awaitTermination()
    return leaderboard_table(spark, run).read()
