"""Detect alerts with hysteresis without scanning a whole topic in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from moodline.operators.ordered import RunningTotal, running_totals
from moodline.operators.records import TIME_ORDER


def find_alerts(
    points: DataFrame, open_threshold: float, close_threshold: float
) -> DataFrame:
    """Find alerts per topic: open below ``open_threshold``, close on reaching ``close_threshold``.

    A point at or above ``close_threshold`` resets the alert state regardless of history. These
    points therefore split a topic into independent segments with at most one alert each.
    """
    if open_threshold > close_threshold:
        raise ValueError("An alert cannot close below the level at which it opens.")
    is_low = col("sentiment") < open_threshold
    is_recovered = col("sentiment") >= close_threshold
    running_counts = {
        "index": RunningTotal("sum", lit(1)),
        "stretch": RunningTotal("sum", is_recovered.cast("int")),
    }
    index = col("index")
    return (
        running_totals(points, ["topic"], TIME_ORDER, running_counts)
        .groupBy("topic", "stretch")
        .agg(
            F.min(when(is_low, struct(*TIME_ORDER))).alias("opened_by"),
            F.max(when(is_recovered, col("ts"))).alias("closed_at"),
            (F.max(when(~is_recovered, index)) - F.min(when(is_low, index)) + 1).alias(
                "n_points"
            ),
            F.min("sentiment").alias("low"),
        )
        .filter(col("opened_by").isNotNull())
        .withColumn("opened_at", col("opened_by.ts"))
        .drop("stretch")
    )


def number_alerts(alerts: DataFrame) -> DataFrame:
    """Assign a 1-based ``alert_no`` within each topic, in the order the alerts opened."""
    preceding_count = {"n_before": RunningTotal("sum", lit(1))}
    return running_totals(alerts, ["topic"], ["opened_by"], preceding_count).select(
        "topic",
        (col("n_before") + 1).alias("alert_no"),
        "opened_at",
        "closed_at",
        "n_points",
        "low",
    )
