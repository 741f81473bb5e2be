"""Build time series for charts. Inputs have ``topic``, ``ts`` and ``sentiment`` columns."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    sequence,
    struct,
    unix_micros,
    when,
)

from moodline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed_time,
    floor_time,
    shift_timestamp,
)
from moodline.operators.ordered import merge_runs, preaggregate_runs
from moodline.operators.records import TIME_ORDER
from moodline.operators.tuning import broadcast_if_small
from moodline.operators.windows import (
    count_and_mean,
    hour_start,
    pooled_count_and_mean,
    window_means,
)
from moodline.session import materialize

ZOOM_LEVELS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def aggregate_zoom_levels(scores: DataFrame) -> DataFrame:
    """Compute the count, mean and range of window means per topic at every zoom level."""
    levels = [
        struct(
            lit(zoom).alias("zoom"),
            floor_time("window_start", unit).alias("bucket_start"),
        )
        for zoom, unit in ZOOM_LEVELS.items()
    ]
    return (
        window_means(scores, keys=["topic"])
        .select("*", inline(array(levels)))
        .groupBy("topic", "zoom", "bucket_start")
        .agg(
            *pooled_count_and_mean(),
            count("*").alias("n_windows"),
            F.min("avg_sentiment").alias("low"),
            F.max("avg_sentiment").alias("high"),
        )
    )


def hourly_quantiles(scores: DataFrame, rank_error: float) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles per topic and hour in bounded memory."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    approx = percentile_approx(
        "sentiment", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return scores.groupBy("topic", hour_start()).agg(
        count("*").alias("n"),
        *[approx[i].alias(name) for i, name in enumerate(quantiles)],
    )


def downsample_m4(points: DataFrame, width: int) -> DataFrame:
    """Downsample each topic to ``width`` pixels, keeping the first, last, min and max of each.

    Those four values are all a line chart can render per pixel. Duplicate deliveries count once.
    """
    ts_us = unix_micros("ts")
    bounds = points.groupBy("topic").agg(
        F.min(ts_us).alias("start"), F.max(ts_us).alias("end")
    )
    scaled_offset = (ts_us - col("start")).cast("decimal(20, 0)") * width
    pixel = call_function("div", scaled_offset, col("end") - col("start") + 1).cast(
        "int"
    )
    sort_key = struct(*TIME_ORDER)
    return (
        points.distinct()
        .join(broadcast_if_small(materialize(bounds)), "topic")
        .groupBy("topic", pixel.alias("pixel"))
        .agg(
            count("*").alias("n"),
            min_by("sentiment", sort_key).alias("first_mean"),
            max_by("sentiment", sort_key).alias("last_mean"),
            F.min("sentiment").alias("low"),
            F.max("sentiment").alias("high"),
        )
    )


def fill_gaps(scores: DataFrame) -> DataFrame:
    """Return one row per topic and minute, forward-filling the mean for minutes without scores.

    Only per-minute aggregates are sorted: at most 1,440 a day, regardless of the topic's volume.
    """
    minute_means = scores.groupBy(
        "topic", floor_time("ts", MINUTE).alias("minute")
    ).agg(*count_and_mean())
    next_minute = lead("minute").over(Window.partitionBy("topic").orderBy("minute"))
    n_empty = coalesce(
        elapsed_time("minute", next_minute, MINUTE).cast("long") - 1, lit(0)
    )

    # Explode long gaps in one-day chunks to keep each array small.
    chunk_size = DAY // MINUTE
    chunk = col("chunk")
    stale_minutes = col("stale_minutes")
    return (
        minute_means.withColumn("n_empty", n_empty)
        .withColumn("chunk", explode(sequence(lit(0), "n_empty", lit(chunk_size))))
        .withColumn(
            "stale_minutes",
            explode(sequence(chunk, least("n_empty", chunk + chunk_size - 1))),
        )
        .select(
            "topic",
            shift_timestamp("minute", MINUTE, stale_minutes).alias("minute_start"),
            when(stale_minutes == 0, col("n")).otherwise(0).alias("n"),
            col("avg_sentiment").alias("sentiment"),
            stale_minutes,
        )
    )


def detect_outages(points: DataFrame, tolerance: timedelta) -> DataFrame:
    """Find gaps longer than ``tolerance`` between each topic's consecutive points."""
    runs = merge_runs(
        preaggregate_runs(points, ["topic"], tolerance), ["topic"], tolerance
    )
    gap_end = lead("first_ts").over(Window.partitionBy("topic").orderBy("first_ts"))
    return (
        runs.select(
            "topic", col("last_ts").alias("silent_from"), gap_end.alias("silent_until")
        )
        .filter(col("silent_until").isNotNull())
        .withColumn("gap_seconds", elapsed_time("silent_from", "silent_until", SECOND))
    )


def means_by_event_and_arrival_time(posts: DataFrame) -> DataFrame:
    """Compare per-minute means by event time (``ts``) and by arrival time (``received_at``)."""
    event_minute = floor_time("ts", MINUTE)
    arrival_minute = floor_time("received_at", MINUTE)
    created = col("minute_start") == event_minute
    arrived = col("minute_start") == arrival_minute
    minutes = array_distinct(array(event_minute, arrival_minute))
    return (
        posts.withColumn("minute_start", explode(minutes))
        .groupBy("minute_start")
        .agg(
            count_if(created).alias("n_created"),
            avg(when(created, col("sentiment"))).alias("created_sentiment"),
            count_if(arrived).alias("n_arrived"),
            avg(when(arrived, col("sentiment"))).alias("arrived_sentiment"),
            count_if(created & arrived).alias("n_both"),
        )
    )
