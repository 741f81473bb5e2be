"""Streaming detection of bursts of posts about each tracked term."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from moodline.operators.matching import TermMatcher, filter_scorable_posts
from moodline.operators.ordered import merge_runs, preaggregate_runs
from moodline.operators.scoring import Scorer
from moodline.operators.windows import exact_mean, exact_total
from moodline.session import cached
from moodline.sources.archive import Archive
from moodline.sources.tables import KeyedTable
from moodline.streaming.revisions import AffectedRanges, unseen
from moodline.streaming.runner import RunConfig


def _runs_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of runs (sessions) of any length. A row with negated sums retracts a run."""
    schema = "term_id bigint, first_ts timestamp, last_ts timestamp, n bigint, total_e4 bigint"
    key = ["term_id", "first_ts", "last_ts"]
    aggregates = {"n": F.sum, "total_e4": F.sum}
    return KeyedTable(
        spark,
        f"{run.folder}/runs",
        schema,
        key,
        aggregates,
        drop_zero="n",
        time="last_ts",
    )


def _seen_posts_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    schema = "term_id bigint, post_id bigint, ts timestamp"
    key = ["term_id", "post_id", "ts"]
    return KeyedTable(spark, f"{run.folder}/seen", schema, key, time="ts")


def read_bursts(spark: SparkSession, run: RunConfig, min_posts: int) -> DataFrame:
    """Return open and closed runs of at least ``min_posts`` posts, with their mean sentiment."""
    bursts = _runs_table(spark, run).read().filter(col("n") >= min_posts)
    return bursts.withColumn("avg_sentiment", exact_mean()).drop("total_e4")


def start_bursts(
    posts: DataFrame,
    scorer: Scorer,
    matcher: TermMatcher,
    run: RunConfig,
    *,
    gap: timedelta,
) -> StreamingQuery:
    """Sessionize each term's posts into runs that end after more than ``gap`` of inactivity.

    New posts are merged with nearby stored runs of the same term, so a late post can merge two
    runs. Spark's session windows would not emit a run until the watermark had closed it.
    """

    def update_runs(batch: DataFrame, batch_id: int) -> None:
        runs, seen_posts = (
            factory(batch.sparkSession, run)
            for factory in (_runs_table, _seen_posts_table)
        )
        matches = matcher.match(batch, scorer.score).select(*seen_posts.key, "compound")
        agg_exprs = count("*").alias("n"), exact_total()
        with (
            unseen(seen_posts, matches, batch_id) as new_matches,
            cached(
                preaggregate_runs(new_matches, ["term_id"], gap, *agg_exprs)
            ) as partial_runs,
        ):
            affected_ranges = AffectedRanges(partial_runs, "first_ts", "last_ts")
            with cached(
                runs.read(batch_id, affected_ranges.near(["term_id"], gap))
            ) as nearby_runs:
                merged_runs = merge_runs(
                    nearby_runs.unionByName(partial_runs), ["term_id"], gap
                )
                retractions = nearby_runs.withColumns(
                    {name: -col(name) for name in runs.folds}
                )
                runs.merge(merged_runs.unionByName(retractions), batch_id)

    return run.for_each_batch(
        filter_scorable_posts(posts, "ts").select("post_id", "ts", "text"), update_runs
    )


def stream_term_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    gap: timedelta = timedelta(seconds=30),
    min_posts: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Detect bursts of posts about each tracked term and return them with their mean sentiment."""
    archive = Archive(spark, data_dir)
    run = RunConfig.to_end(spark, output)
    posts = archive.stream("posts")
    start_bursts(
        posts, archive.scorer(), archive.matcher(), run, gap=gap
    ).awaitTermination()
    return read_bursts(spark, run, min_posts)
