"""Forecast each term's next-hour sentiment with a first-order autoregressive (AR(1)) model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    max_by,
    regr_count,
    regr_intercept,
    regr_slope,
    when,
)

from moodline.functions.clock import HOUR
from moodline.operators.terms import hourly_means
from moodline.operators.windows import explode_to_following_buckets
from moodline.plans.terms import load_dated_matches
from moodline.sources.archive import Archive

# Lagged means with a range at or below this are treated as constant, so the slope is undefined.
_MIN_RANGE = 1e-9


def forecast_next_hour(hourly_df: DataFrame, min_pairs: int) -> DataFrame:
    """Regress each term's hourly mean on the previous hour's mean and forecast the next hour.

    All least-squares fits are computed in one aggregation, without collecting any term's series.
    """
    mean, lag, x, y = (col(name) for name in ("avg_sentiment", "age", "x", "y"))
    paired_x = when(y.isNotNull(), x)
    forecast = col("intercept") + col("slope") * col("last_mean")
    return (
        explode_to_following_buckets(hourly_df, "hour_start", HOUR, 1)
        .groupBy("term_id", "hour_start")
        .agg(
            F.max(when(lag == 1, mean)).alias("x"),
            F.max(when(lag == 0, mean)).alias("y"),
        )
        .groupBy("term_id")
        .agg(
            regr_count(y, x).alias("n_pairs"),
            regr_intercept(y, x).alias("intercept"),
            regr_slope(y, x).alias("slope"),
            F.max("hour_start").alias("forecast_hour"),
            max_by(x, "hour_start").alias("last_mean"),
            (F.max(paired_x) - F.min(paired_x)).alias("spread"),
        )
        .filter((col("n_pairs") >= min_pairs) & (col("spread") > _MIN_RANGE))
        .withColumn("forecast", least(greatest(forecast, lit(0.0)), lit(1.0)))
        .drop("last_mean", "spread")
    )


def forecast_term_sentiment(
    spark: SparkSession, data_dir: str, *, min_pairs: int = 12
) -> DataFrame:
    """Fit an AR(1) model per tracked term and forecast its sentiment for the next hour."""
    return forecast_next_hour(
        hourly_means(load_dated_matches(Archive(spark, data_dir))), min_pairs
    )
