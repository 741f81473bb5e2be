"""Hashtag reports. ``tagged_df`` holds scored posts with an array of distinct ``tags``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    call_function,
    col,
    count,
    desc,
    explode,
    explode_outer,
    inline,
    lit,
    regexp_replace,
    when,
)

from moodline.functions import valence
from moodline.functions.clock import HOUR, utc_day
from moodline.functions.text import extract_hashtags
from moodline.operators.copies import deduplicate_posts
from moodline.operators.matching import TermMatcher
from moodline.operators.ordered import top_k
from moodline.operators.scoring import Scorer
from moodline.operators.tuning import with_column_once
from moodline.operators.windows import (
    count_and_mean,
    count_and_total,
    explode_to_following_buckets,
    hour_start,
    pooled_count_and_mean,
)
from moodline.session import materialize


def _score_and_tag(posts: DataFrame, scorer: Scorer) -> DataFrame:
    return with_column_once(scorer.score(posts), "tags", extract_hashtags("text"))


def score_tagged(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Score posts that may contain hashtags and extract their ``tags``. Duplicates are kept."""
    return _score_and_tag(posts.filter(col("text").contains("#")), scorer)


def explode_tags(tagged_df: DataFrame) -> DataFrame:
    """Explode ``tags`` into one row per ``tag``."""
    return tagged_df.withColumn("tag", explode("tags")).drop("tags")


def daily_means(tagged_df: DataFrame) -> DataFrame:
    """Compute post count, distinct author count and mean sentiment per tag and UTC day."""
    return (
        explode_tags(tagged_df)
        .groupBy("tag", utc_day("ts").alias("utc_day"), "author_id")
        .agg(*count_and_total())
        .groupBy("tag", "utc_day")
        .agg(count("author_id").alias("n_authors"), *pooled_count_and_mean())
        .select("tag", "utc_day", "n", "n_authors", "avg_sentiment")
    )


def trending(
    tagged_df: DataFrame, k: int, prior_hours: int, min_posts: int
) -> DataFrame:
    """Return the top ``k`` tags per hour by growth relative to the preceding ``prior_hours``."""
    hourly_stats = (
        explode_tags(tagged_df).groupBy("tag", hour_start()).agg(*count_and_mean())
    )
    is_current = col("age") == 0
    growth_df = (
        explode_to_following_buckets(hourly_stats, "hour_start", HOUR, prior_hours)
        .groupBy("tag", "hour_start")
        .agg(
            F.max(when(is_current, col("n"))).alias("n"),
            F.sum(when(~is_current, col("n")).otherwise(0)).alias("prior_n"),
            F.max(when(is_current, col("avg_sentiment"))).alias("avg_sentiment"),
        )
        .filter(col("n") >= min_posts)
        .withColumn("growth", col("n") / (col("prior_n") + 1))
    )
    return top_k(
        growth_df, ["hour_start"], [desc("growth"), desc("n"), "tag"], k
    ).select("hour_start", "place", "tag", "n", "prior_n", "growth", "avg_sentiment")


def related_to_terms(
    posts: DataFrame, scorer: Scorer, matcher: TermMatcher, k: int, min_posts: int
) -> DataFrame:
    """Return the top ``k`` tags per term, ranked by the Jaccard index of their post sets."""
    tag_counts = (
        posts.select("post_id", extract_hashtags("text").alias("tags"))
        .distinct()
        .select(explode_outer("tags").alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("n_tag"))
    )
    # Append a null tag to every match so the same aggregation also yields per-term totals.
    other_tags = array_remove("tags", regexp_replace("term", r"\A#", ""))
    tags = array_append(other_tags, lit(None).cast("string")).alias("tags")
    matched_df = matcher.match(posts, lambda df: _score_and_tag(df, scorer))
    deduplicated_df = deduplicate_posts(matched_df, "term_id", tags)
    pair_stats = (
        explode_tags(deduplicated_df).groupBy("term_id", "tag").agg(*count_and_mean())
    )
    frequent_pairs = materialize(pair_stats.filter(col("n") >= min_posts))
    term_counts = frequent_pairs.filter("tag is null").select(
        "term_id", col("n").alias("n_term")
    )
    jaccard = col("n") / (col("n_term") + col("n_tag") - col("n"))
    overlap_df = (
        frequent_pairs.join(tag_counts, "tag")
        .join(term_counts, "term_id")
        .withColumn("overlap", jaccard)
    )
    return top_k(overlap_df, ["term_id"], [desc("overlap"), "tag"], k).select(
        "term_id", "place", "tag", col("n").alias("n_both"), "overlap", "avg_sentiment"
    )


def heavy_hitters(
    tagged_df: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Find tags with at least ``min_share`` of tag occurrences in positive or in negative posts.

    Each task keeps one fixed-size frequent-items sketch per polarity instead of a count per tag.
    The count error, as a fraction of all occurrences, is below ``max_error``. Tags that fall more
    than ``max_error`` below ``min_share`` are never reported.
    """
    # A sketch of m items has error at most 3.5 / m of all occurrences; size it for max_error / 2.
    capacity = math.ceil(7 / max_error)
    n_candidates = math.ceil(1 / (min_share - max_error))
    top_tags = call_function("approx_top_k", "tag", lit(n_candidates), lit(capacity))
    polarity = col("polarity")
    return (
        explode_tags(
            tagged_df.select(
                "tags", valence.polarity(col("compound")).alias("polarity")
            )
        )
        .filter(polarity != 0)
        .groupBy(polarity)
        .agg(top_tags.alias("top"), count("*").alias("n_uses"))
        .select(
            when(polarity > 0, "positive").otherwise("negative").alias("side"),
            inline("top").alias("tag", "approx_uses"),
            "n_uses",
        )
        .filter(col("approx_uses") >= (min_share - max_error / 2) * col("n_uses"))
    )
