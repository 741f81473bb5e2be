"""Join streaming replies to their parent posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.clock import SECOND, elapsed_time, shift_timestamp
from moodline.operators.matching import filter_scorable_posts
from moodline.operators.scoring import Scorer
from moodline.session import cached
from moodline.sources.archive import Archive
from moodline.sources.tables import KeyedTable, RowFilter
from moodline.streaming.revisions import AffectedRanges
from moodline.streaming.runner import RunConfig


def reactions_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of matched replies, with parent sentiment and an opposite-polarity flag."""
    schema = """
        post_id bigint, parent_id bigint, delay_seconds double, sentiment double,
        parent_sentiment double, opposed boolean"""
    return KeyedTable(spark, f"{run.folder}/reactions", schema, key=["post_id"])


def _posts_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    schema = "post_id bigint, ts timestamp, reply_to bigint, sentiment double"
    return KeyedTable(
        spark, f"{run.folder}/posts", schema, key=["post_id", "ts"], time="ts"
    )


def _join_replies_to_parents(
    replies: DataFrame, parents: DataFrame, within: timedelta
) -> DataFrame:
    parents = parents.select("post_id", "ts", "sentiment")
    return (
        replies.filter(col("reply_to") != col("post_id"))
        .withColumnRenamed("reply_to", "parent_id")
        .join(parents.toDF("parent_id", "parent_ts", "parent_sentiment"), "parent_id")
        .filter(
            col("ts").between(col("parent_ts"), shift_timestamp("parent_ts", within))
        )
        .withColumn("delay_seconds", elapsed_time("parent_ts", "ts", SECOND))
        .withColumn(
            "opposed", (col("sentiment") - 0.5) * (col("parent_sentiment") - 0.5) < 0
        )
    )


def _related_posts_filter(batch_posts: DataFrame, within: timedelta) -> RowFilter:
    """Build a filter for stored posts that are parents of, or replies to, the batch's posts."""
    affected = AffectedRanges(batch_posts, "ts")
    ts = col("ts")

    def explode_join_keys(posts: DataFrame, *id_cols: str) -> DataFrame:
        exploded = posts.select("*", posexplode(array(*id_cols)).alias("_role", "_id"))
        return exploded.filter(col("_id").isNotNull())

    batch_keys = (
        explode_join_keys(batch_posts, "reply_to", "post_id")
        .select("_role", "_id")
        .distinct()
    )

    def filter_related(stored: DataFrame) -> DataFrame:
        candidates = explode_join_keys(
            stored.filter(affected.meets(ts, ts, within)), "post_id", "reply_to"
        )
        return candidates.join(affected.as_side(batch_keys), ["_role", "_id"], "semi")

    return filter_related


def start_reactions(
    posts: DataFrame, scorer: Scorer, run: RunConfig, *, within: timedelta
) -> StreamingQuery:
    """Join replies to their parents into :func:`reactions_table`, regardless of arrival order.

    Each batch loads the related stored posts in one scan of the nearby time ranges. Unlike a
    stream-stream join, which keeps all replies to a post in one state partition, the batch join
    can split a skewed partition when one post receives a large number of replies.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        posts_table, output_table = (
            get_table(batch.sparkSession, run)
            for get_table in (_posts_table, reactions_table)
        )
        scored = scorer.score(batch).select("post_id", "ts", "reply_to", "sentiment")
        with (
            cached(scored.distinct()) as batch_posts,
            cached(
                posts_table.read(batch_id, _related_posts_filter(batch_posts, within))
            ) as related_posts,
        ):
            posts_table.upsert(batch_posts, batch_id)
            candidates = batch_posts.unionByName(related_posts)
            output_table.merge(
                _join_replies_to_parents(candidates, candidates, within), batch_id
            )

    scorable_posts = filter_scorable_posts(posts, "ts").select(
        "post_id", "ts", "reply_to", "text"
    )
    return run.for_each_batch(scorable_posts, process_batch)


def stream_reply_reactions(
    spark: SparkSession,
    data_dir: str,
    *,
    within: timedelta = timedelta(minutes=10),
    output: str | None = None,
) -> DataFrame:
    """Compare reply and parent sentiment for replies posted at most ``within`` after the parent."""
    archive = Archive(spark, data_dir)
    run = RunConfig.to_end(spark, output)
    posts = archive.stream("posts")
    start_reactions(posts, archive.scorer(), run, within=within).awaitTermination()
    return reactions_table(spark, run).read()
