"""Time series for charts, built from the stored score and average logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from moodline import defaults
from moodline.operators import change_points, smoothing, timelines, viewers
from moodline.operators.records import parse_valid_scores
from moodline.session import work_folder
from moodline.sources.archive import Archive
from moodline.sources.tables import PartitionedTable

ZOOM_SCHEMA = """
    topic string, zoom string, bucket_start timestamp, n bigint, avg_sentiment double,
    n_windows bigint, low double, high double"""


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_scores(Archive(spark, data_dir).table("score_messages"))


def _load_published_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_scores(Archive(spark, data_dir).table("average_messages"))


def timeline_zoom_levels(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store minute, hour and day rollups of each monitor's timeline as chart zoom levels."""
    table = PartitionedTable(
        spark, output or work_folder(spark, "zoom"), ZOOM_SCHEMA, "zoom"
    )
    table.replace(timelines.aggregate_zoom_levels(_load_scores(spark, data_dir)))
    return table.read()


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate score percentiles per monitor and hour, for a band around the mean."""
    return timelines.hourly_quantiles(_load_scores(spark, data_dir), rank_error)


def timeline_sparkline(
    spark: SparkSession, data_dir: str, *, width: int = 400
) -> DataFrame:
    """Downsample each monitor's published means to a sparkline, using M4 to preserve extremes."""
    return timelines.downsample_m4(_load_published_means(spark, data_dir), width)


def timeline_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-minute series for each monitor, forward-filling the mean over empty minutes."""
    return timelines.fill_gaps(_load_scores(spark, data_dir))


def timeline_smoothing(
    spark: SparkSession, data_dir: str, *, weight: float = 0.1
) -> DataFrame:
    """Smooth each monitor's published means with an exponentially weighted moving average."""
    return smoothing.smooth(_load_published_means(spark, data_dir).distinct(), weight)


def timeline_outages(
    spark: SparkSession, data_dir: str, *, tolerance: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Detect intervals in which a monitor published no means and its chart stopped updating."""
    return timelines.detect_outages(_load_published_means(spark, data_dir), tolerance)


def sentiment_change_points(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: timedelta = timedelta(minutes=10),
    min_scores: int = 20,
    min_gain: float = 1.0,
) -> DataFrame:
    """Segment each monitor's history at change points to identify sustained sentiment shifts."""
    return change_points.segment_by_change_points(
        _load_scores(spark, data_dir), grid, min_scores, min_gain
    )


def broadcast_to_viewers(
    spark: SparkSession, data_dir: str, *, topic: str = defaults.AVERAGE_TOPIC
) -> DataFrame:
    """Match each viewer session to the means published while it was connected."""
    archive = Archive(spark, data_dir)
    published_means = parse_valid_scores(archive.log("average_messages").read(topic))
    return viewers.received_by_sessions(
        published_means, archive.table("viewer_sessions")
    )


def viewer_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent viewers per hour, which is the peak fan-out of a published mean."""
    return viewers.hourly_audience(Archive(spark, data_dir).table("viewer_sessions"))
