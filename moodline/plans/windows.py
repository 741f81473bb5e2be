"""Windowed aggregations over the stored score log, across all monitors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from moodline import defaults
from moodline.functions.codecs import parse_number
from moodline.operators.records import parse_valid_scores
from moodline.operators.windows import (
    Windows,
    chart_errors,
    long_window_means,
    window_means,
)
from moodline.sources.archive import Archive


def window_mean_tumbling(
    spark: SparkSession, data_dir: str, *, window: timedelta = defaults.WINDOW
) -> DataFrame:
    """Compute the count, sum and mean of scores per topic and tumbling window."""
    scores = parse_valid_scores(Archive(spark, data_dir).table("score_messages"))
    return window_means(scores, Windows(window), keys=["topic"])


def window_sum(
    spark: SparkSession, data_dir: str, *, window: timedelta = defaults.WINDOW
) -> DataFrame:
    """Sum the scores per topic and window."""
    return window_mean_tumbling(spark, data_dir, window=window).drop(
        "n", "avg_sentiment"
    )


def window_count(
    spark: SparkSession, data_dir: str, *, window: timedelta = defaults.WINDOW
) -> DataFrame:
    """Count the scores per topic and window."""
    return window_mean_tumbling(spark, data_dir, window=window).drop(
        "total", "avg_sentiment"
    )


def filter_nonempty(
    spark: SparkSession, data_dir: str, *, window: timedelta = defaults.WINDOW
) -> DataFrame:
    """Return valid and rejected record counts for windows with at least one valid score.

    A window with only invalid records is treated as empty and publishes no mean.
    """
    records = Archive(spark, data_dir).table("score_messages")
    return (
        records.withColumn("score", parse_number(col("msg_value")))
        .groupBy("topic", Windows(window).of("ts"))
        .agg(count("score").alias("n"), count_if(isnull("score")).alias("n_rejected"))
        .filter(col("n") > 0)
        .select("topic", col("window.start").alias("window_start"), "n", "n_rejected")
    )


def long_rolling_mean(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = timedelta(minutes=30),
    slide: timedelta = timedelta(seconds=20),
) -> DataFrame:
    """Compute each monitor's trend line as the mean over a long sliding window."""
    scores = parse_valid_scores(Archive(spark, data_dir).table("score_messages"))
    return long_window_means(scores, Windows(window, slide), keys=["topic"])


def tune_window_length(
    spark: SparkSession,
    data_dir: str,
    *,
    window_seconds: Sequence[int] = (2, 10, 60, 600, 3600),
) -> DataFrame:
    """Compare candidate window lengths by how well their means predict subsequent scores."""
    return chart_errors(
        parse_valid_scores(Archive(spark, data_dir).table("score_messages")),
        window_seconds,
    )
