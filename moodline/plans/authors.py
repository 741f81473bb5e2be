"""Reports on author activity, repost influence and reply threads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from moodline.functions.text import digest
from moodline.operators import authors
from moodline.operators.copies import deduplicate_posts
from moodline.operators.matching import is_in_language
from moodline.sources.archive import Archive


def _all_posts(archive: Archive, *columns: str) -> DataFrame:
    """Return deduplicated posts in all languages; only English posts are scored."""
    return deduplicate_posts(
        archive.scorer().score(archive.texts(), only=is_in_language()), *columns
    )


def flooding_authors(
    spark: SparkSession,
    data_dir: str,
    *,
    span: timedelta = timedelta(minutes=1),
    min_rate: int = 3,
) -> DataFrame:
    """Find authors who post fast enough to bias the window means, and the direction of the bias."""
    archive = Archive(spark, data_dir)
    scored = archive.scorer().score(archive.english_posts("ts", "author_id"))
    posts = deduplicate_posts(scored, "author_id", "ts", digest("text").alias("digest"))
    return authors.find_flooding_authors(posts, span, min_rate)


def author_influence(
    spark: SparkSession, data_dir: str, *, iterations: int = 15
) -> DataFrame:
    """Rank authors by influence in the repost graph, and report the sentiment they spread."""
    posts = _all_posts(Archive(spark, data_dir), "author_id", "repost_of")
    return authors.influence(posts, iterations)


def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of each full reply thread, at any depth, with that of its root post."""
    return authors.summarize_threads(_all_posts(Archive(spark, data_dir), "reply_to"))
