"""Load, filter and encode posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from moodline import defaults
from moodline.functions import codecs
from moodline.operators import feed
from moodline.operators.matching import filter_by_language, filter_tracked_posts
from moodline.session import work_folder
from moodline.sources.archive import Archive
from moodline.sources.tables import next_version, write_with_success_marker


def source_posts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the raw feed into a typed posts table, quarantining malformed lines.

    A single pass writes a new version under ``output``. Posts go to the ``kind=status`` partition,
    and lines that are not JSON objects go to ``kind=broken`` with their payload. Returns the posts.
    """
    version_path = next_version(spark, output or work_folder(spark, "posts"))
    kind = col("kind")
    lines = (
        feed.parse_lines(Archive(spark, data_dir).texts("status_lines"))
        .filter(kind.isin("status", "broken"))
        .withColumn("payload", when(kind == "broken", col("payload")))
        .select(*feed.POST_COLUMNS, "payload", kind)
    )
    write_with_success_marker(lines, version_path, "kind")
    stored_lines = spark.read.schema(lines.schema).parquet(version_path)
    return stored_lines.filter(kind == "status").select(feed.POST_COLUMNS)


def project_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each status in the raw feed, the only field needed for scoring."""
    lines = Archive(spark, data_dir).texts("status_lines")
    return feed.parse_status_texts(lines).select("line_id", "text")


def feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = defaults.TERM,
    language: str = defaults.LANGUAGE,
) -> DataFrame:
    """Return hourly counts of statuses, notices, bad records and posts passing each filter."""
    return feed.hourly_health(
        Archive(spark, data_dir).texts("status_lines"), term, language
    )


def filter_language(
    spark: SparkSession, data_dir: str, *, language: str = defaults.LANGUAGE
) -> DataFrame:
    """Return archived posts in the given language, which defaults to the lexicon's."""
    posts = Archive(spark, data_dir).table("posts")
    return filter_by_language(posts, language).select("post_id", "ts", "text")


def filter_track(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = defaults.TERM,
    language: str = defaults.LANGUAGE,
) -> DataFrame:
    """Return archived posts that contain the tracked term as a word, hashtag or mention."""
    posts = Archive(spark, data_dir).table("posts")
    return filter_tracked_posts(posts, term, language).select("post_id", "ts", "text")


def encode_text(
    spark: SparkSession, data_dir: str, *, charset: str = defaults.CHARSET
) -> DataFrame:
    """Encode each archived post's text as a binary message value."""
    value = codecs.encode(col("text"), charset).alias("msg_value")
    return Archive(spark, data_dir).table("posts").select("post_id", value)
