"""Deduplicate posts, which may appear any number of times in the archive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from moodline.functions import valence
from moodline.operators.tuning import prefilter_by_keys


def deduplicate_posts(scored_posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per post with its post_id, the given columns and its scores.

    Duplicates are identical in every column, so they can be dropped after scoring, when rows are
    narrow and no text has to be shuffled.
    """
    deduplicated = scored_posts.select("post_id", *columns, "compound").distinct()
    return deduplicated.withColumn("sentiment", valence.rescale(col("compound")))


def _prefilter_texts(
    df: DataFrame, posts: DataFrame, max_broadcast_rows: int | None
) -> DataFrame:
    texts = posts.select("post_id", "text").filter(col("text").isNotNull())
    return prefilter_by_keys(texts, df, "post_id", max_broadcast_rows)


def with_texts(
    df: DataFrame, posts: DataFrame, max_broadcast_rows: int | None = None
) -> DataFrame:
    """Join each row to its ``text`` on post_id, dropping rows whose post has no text.

    Posts are prefiltered so that only the required texts are shuffled. Duplicates are dropped
    before the join, where a heavily duplicated post would cause skew.
    """
    texts = _prefilter_texts(df, posts, max_broadcast_rows).dropDuplicates(["post_id"])
    return texts.join(df, "post_id").select(*df.columns, "text")


def with_text_features(
    df: DataFrame, posts: DataFrame, extract_features: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join the columns from ``extract_features`` like :func:`with_texts`, without shuffling text."""
    return df.join(
        extract_features(_prefilter_texts(df, posts, None)).drop("text").distinct(),
        "post_id",
    )
