"""Streaming mean sentiment, deduplicated by text so bursts of identical posts cannot bias it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct
from pyspark.sql.streaming import StreamingQuery

from moodline import defaults
from moodline.functions.clock import MINUTE, floor_time, shift_timestamp
from moodline.functions.text import digest
from moodline.functions.valence import to_fixed_point
from moodline.operators.matching import filter_scorable_posts, filter_tracked_posts
from moodline.operators.scoring import Scorer
from moodline.operators.windows import explode_to_following_buckets, exact_mean
from moodline.session import cached
from moodline.sources.archive import Archive
from moodline.sources.tables import KeyedTable
from moodline.streaming.revisions import AffectedRanges, unseen
from moodline.streaming.runner import RunConfig


def _minutes_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the per-minute totals table. Integer sums allow duplicates to be retracted exactly."""
    schema = "minute_start timestamp, n_fresh bigint, n_repeats bigint, total_e4 bigint"
    merge_aggs = dict.fromkeys(["n_fresh", "n_repeats", "total_e4"], F.sum)
    return KeyedTable(
        spark, f"{run.folder}/minutes", schema, ["minute_start"], merge_aggs
    )


def read_deduplicated_means(spark: SparkSession, run: RunConfig) -> DataFrame:
    """Return per-minute counts of original and duplicate posts, and the mean of the originals."""
    minute_totals = _minutes_table(spark, run).read()
    return minute_totals.withColumn("avg_sentiment", exact_mean(n="n_fresh")).drop(
        "total_e4"
    )


def _text_occurrences_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of text occurrences, aggregated to one row per text digest and minute."""
    schema = """
        digest binary, minute_start timestamp, first struct<ts: timestamp, compound_e4: int>,
        last_ts timestamp, n bigint"""
    key = ["digest", "minute_start"]
    merge_aggs = {"first": F.min, "last_ts": F.max, "n": F.sum}
    return KeyedTable(
        spark, f"{run.folder}/sightings", schema, key, merge_aggs, time="minute_start"
    )


def _seen_posts_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    schema = "post_id bigint, ts timestamp"
    return KeyedTable(spark, f"{run.folder}/seen", schema, ["post_id", "ts"], time="ts")


def _signed_totals(occurrences: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute per-minute totals over sets of occurrences partitioned and weighted by ``sign``.

    Only a text's first post in a minute can be an original, and only if the text did not occur
    within ``lookback``. Any such occurrence is in the same or the previous bucket of that length.
    """
    bucketed = occurrences.withColumn("period", floor_time("minute_start", lookback))
    window_spec = Window.partitionBy("sign", "digest", "period").orderBy("minute_start")
    expires_at = shift_timestamp(lag("last_ts").over(window_spec), lookback)
    is_original = coalesce(expires_at < col("first.ts"), lit(True))
    sign = col("sign")
    original_flag = col("fresh")
    return (
        explode_to_following_buckets(bucketed, "period", lookback, 1)
        .withColumn("fresh", is_original.cast("int"))
        .filter(col("age") == 0)
        .groupBy("minute_start")
        .agg(
            F.sum(sign * original_flag).alias("n_fresh"),
            F.sum(sign * (col("n") - original_flag)).alias("n_repeats"),
            F.sum(sign * original_flag * col("first.compound_e4")).alias("total_e4"),
        )
        .filter("n_fresh != 0 OR n_repeats != 0 OR total_e4 != 0")
    )


def start_repeat_suppression(
    posts: DataFrame,
    scorer: Scorer,
    run: RunConfig,
    *,
    memory_minutes: int,
    term: str = defaults.TERM,
) -> StreamingQuery:
    """Keep :func:`read_deduplicated_means` current, ignoring texts seen within ``memory_minutes``.

    A late-arriving post can turn a later one into a duplicate, so nearby occurrences of its text
    are aggregated with and without the batch, and the delta is added to the per-minute totals.
    """
    lookback = memory_minutes * MINUTE
    occurrence_cols = {
        "digest": digest("text"),
        "minute_start": floor_time("ts", MINUTE),
        "first": struct("ts", to_fixed_point(col("compound")).alias("compound_e4")),
        "last_ts": col("ts"),
        "n": lit(1),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        occurrences_table = _text_occurrences_table(spark, run)
        batch_occurrences = (
            scorer.score(batch)
            .withColumns(occurrence_cols)
            .select("post_id", "ts", *occurrence_cols)
        )
        with unseen(
            _seen_posts_table(spark, run), batch_occurrences, batch_id
        ) as new_rows:
            nearby_filter = AffectedRanges(new_rows, "minute_start").near(
                ["digest"], lookback
            )
            occurrences_table.merge(new_rows, batch_id)
            with cached(occurrences_table.read(batch_id, nearby_filter)) as before:
                agg_exprs = [
                    agg_fn(name).alias(name)
                    for name, agg_fn in occurrences_table.folds.items()
                ]
                after = (
                    before.union(new_rows.select(before.columns))
                    .groupBy(occurrences_table.key)
                    .agg(*agg_exprs)
                )
                signed_rows = after.selectExpr("*", "1 AS sign").union(
                    before.selectExpr("*", "-1")
                )
                _minutes_table(spark, run).upsert(
                    _signed_totals(signed_rows, lookback), batch_id
                )

    term_posts = filter_tracked_posts(filter_scorable_posts(posts, "ts"), term).select(
        "post_id", "ts", "text"
    )
    return run.for_each_batch(term_posts, process_batch)


def stream_suppress_repeats(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = defaults.TERM,
    memory_minutes: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Return a term's mean sentiment per minute, excluding posts that duplicate a recent text."""
    archive = Archive(spark, data_dir)
    run = RunConfig.to_end(spark, output)
    start_repeat_suppression(
        archive.stream("posts"),
        archive.scorer(),
        run,
        memory_minutes=memory_minutes,
        term=term,
    ).awaitTermination()
    return read_deduplicated_means(spark, run)
