"""Author and thread reports. Inputs must be deduplicated, scored posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, struct, try_divide, when

from moodline.functions.clock import floor_time
from moodline.operators.graphs import find_roots, page_rank
from moodline.operators.tuning import join_lookup
from moodline.operators.windows import (
    count_and_total,
    explode_to_following_buckets,
    pooled_count_and_mean,
)
from moodline.session import materialize, stage


def peak_rates(posts: DataFrame, span: timedelta, min_rate: int) -> DataFrame:
    """Find each author's peak post count in (ts - span, ts] and its first ts, if >= ``min_rate``.

    A post enters the sliding window at its ts and expires one span later. All posts in a bucket
    of that length expire in the next, so each (author, bucket) can be summed independently.
    """
    post_counts = posts.groupBy("author_id", "ts").agg(count("*").alias("n"))
    is_entry, n = col("age") == 0, col("n")
    bucket_window = Window.partitionBy("author_id", floor_time("ts", span)).orderBy(
        "ts"
    )
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_count = F.sum(when(is_entry, 0).otherwise(n)).over(unbounded_window)
    running_delta = F.sum(when(is_entry, n).otherwise(-n)).over(bucket_window)
    return (
        explode_to_following_buckets(post_counts, "ts", span, 1)
        .withColumn("rate", initial_count + running_delta)
        .filter(is_entry & (col("rate") >= min_rate))
        .groupBy("author_id")
        .agg(
            F.max("rate").alias("peak_rate"),
            min_by("ts", struct(-col("rate"), "ts")).alias("peak_ts"),
        )
    )


def find_flooding_authors(
    posts: DataFrame, span: timedelta, min_rate: int
) -> DataFrame:
    """Find authors reaching ``min_rate``, with post and distinct text counts and mean sentiment."""
    posts = materialize(posts.select("author_id", "ts", "digest", "sentiment"))
    author_stats = (
        posts.groupBy("author_id", "digest")
        .agg(*count_and_total())
        .groupBy("author_id")
        .agg(count("*").alias("n_texts"), *pooled_count_and_mean())
    )
    return (
        peak_rates(posts, span, min_rate)
        .join(author_stats, "author_id")
        .select("author_id", "peak_rate", "peak_ts", "n", "n_texts", "avg_sentiment")
    )


def influence(posts: DataFrame, iterations: int) -> DataFrame:
    """Compute author PageRank on the repost graph, with reposts received and mean sentiment."""
    authored_posts = posts.filter(col("author_id").isNotNull())
    posts = materialize(
        authored_posts.select("post_id", "author_id", "repost_of", "sentiment")
    )
    reposts = posts.select(
        col("repost_of").alias("post_id"), col("author_id").alias("source")
    )
    originals = posts.select("post_id", col("author_id").alias("target"))
    edges = reposts.join(originals, "post_id").filter(col("source") != col("target"))
    author_sentiment = posts.groupBy("author_id").agg(
        avg("sentiment").alias("avg_sentiment")
    )
    ranks = page_rank(edges, iterations).toDF("author_id", "influence", "n_reposted")
    return ranks.join(author_sentiment, "author_id", "left")


def summarize_threads(posts: DataFrame) -> DataFrame:
    """Compute reply count, depth, and root and reply sentiment for each root post with replies.

    Replies are pre-aggregated by parent and only parents are resolved to their roots, so a post
    with many replies contributes a single row.
    """
    projected = posts.select("post_id", "reply_to", "sentiment")
    posts = materialize(projected.toDF("node", "parent", "sentiment"))
    reply_stats = posts.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_replies"), *count_and_total()
    )
    parents = stage(posts.join(reply_stats, "node"))
    candidate_edges = parents.select("node", "parent").dropna()
    edges = join_lookup(
        candidate_edges,
        parents.select("node").toDF("parent"),
        "parent",
        spread_by="node",
    )
    roots = parents.join(edges, "node", "anti").selectExpr(
        "node", "node AS root", "0 AS depth"
    )
    depth = col("depth")
    return (
        find_roots(edges)
        .union(roots)
        .join(parents, "node")
        .groupBy(col("root").alias("root_id"))
        .agg(
            F.sum("n_replies").alias("n_replies"),
            F.max(depth + 1).cast("int").alias("depth"),
            F.max(when(depth == 0, col("sentiment"))).alias("root_sentiment"),
            try_divide(F.sum("total"), F.sum("n")).alias("reply_sentiment"),
        )
    )
