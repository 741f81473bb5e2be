"""Reports on the hashtags of English posts, tracked or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.operators import hashtags
from moodline.operators.copies import deduplicate_posts
from moodline.operators.hashtag_graph import HashtagGraph
from moodline.sources.archive import Archive


def _load_tagged_posts(
    spark: SparkSession, data_dir: str, *non_null_cols: str
) -> DataFrame:
    archive = Archive(spark, data_dir)
    return hashtags.score_tagged(
        archive.english_posts(*non_null_cols), archive.scorer()
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily volume, author count and sentiment of every hashtag."""
    posts = deduplicate_posts(
        _load_tagged_posts(spark, data_dir, "ts"), "tags", "ts", "author_id"
    )
    return hashtags.daily_means(posts)


def trending_hashtags(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    prior_hours: int = 6,
    min_posts: int = 3,
) -> DataFrame:
    """Find each hour's fastest-rising hashtags and their sentiment, as candidates for tracking."""
    posts = deduplicate_posts(_load_tagged_posts(spark, data_dir, "ts"), "tags", "ts")
    return hashtags.trending(posts, k, prior_hours, min_posts)


def related_hashtags(
    spark: SparkSession, data_dir: str, *, k: int = 10, min_posts: int = 2
) -> DataFrame:
    """Find the hashtags that co-occur most with each term, and the sentiment of posts with both."""
    archive = Archive(spark, data_dir)
    posts = archive.english_posts()
    return hashtags.related_to_terms(
        posts, archive.scorer(), archive.matcher(), k, min_posts
    )


def approx_heavy_hashtags(
    spark: SparkSession, data_dir: str, *, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the heavy-hitter hashtags of positive and negative posts in bounded memory."""
    return hashtags.heavy_hitters(_load_tagged_posts(spark, data_dir), share, error)


def hashtag_clusters(
    spark: SparkSession, data_dir: str, *, min_posts: int = 2, max_ratio: int = 50
) -> DataFrame:
    """Cluster co-occurring hashtags and compute the sentiment of each cluster."""
    graph = HashtagGraph(deduplicate_posts(_load_tagged_posts(spark, data_dir), "tags"))
    return graph.clusters(min_posts, max_ratio)


def hashtag_sentiment_propagation(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = 10,
    prior_weight: float = 5.0,
) -> DataFrame:
    """Smooth the sentiment of rare hashtags by propagating it from co-occurring hashtags."""
    graph = HashtagGraph(deduplicate_posts(_load_tagged_posts(spark, data_dir), "tags"))
    return graph.spread_sentiment(iterations, prior_weight)
