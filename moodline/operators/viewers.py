"""Audience and delivery metrics for chart viewers, without joining sessions to points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    log,
    max_by,
    try_divide,
    when,
)

from moodline.functions.clock import HOUR, floor_time
from moodline.operators.ordered import RunningTotal, running_totals
from moodline.operators.windows import hour_start

# Keep a separate decimal sum for each power of a million in the data, so that subtracting two
# large running sums loses no precision and an extreme outlier cannot overflow them.
_MAGNITUDE_STEP = 1e6


def received_by_sessions(points: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each session's point count, time span and mean over [connected_at, disconnected_at).

    Points and session boundaries are unioned into one timeline with running totals of the points.
    Each session's totals are the difference between those at its end and start, so the cost scales
    with points plus sessions, not with their product.
    """
    magnitude = greatest(floor(log(_MAGNITUDE_STEP, F.abs("sentiment"))), lit(0))
    points = points.withColumn("magnitude", magnitude)
    # Safe to collect: the range of a double spans only 52 of these magnitudes.
    magnitudes = [
        row.magnitude for row in points.select("magnitude").distinct().collect()
    ]
    sum_cols = {f"sum_{m}": m for m in magnitudes}

    totals_by_ts = points.groupBy("ts").agg(
        count("*").alias("n"),
        *[F.sum(_scaled_sentiment(m)).alias(name) for name, m in sum_cols.items()],
    )
    point_ts = when(col("sign").isNull(), col("ts"))
    timeline = running_totals(
        totals_by_ts.unionByName(
            _session_boundary_events(sessions), allowMissingColumns=True
        ),
        keys=[],
        order=[asc_nulls_last("ts"), asc_nulls_last("session_id")],
        totals={
            "previous_ts": RunningTotal("max", point_ts),
            "next_ts": RunningTotal("min", point_ts, ahead=True),
            **{name: RunningTotal("sum", col(name)) for name in ["n", *sum_cols]},
        },
    )

    def boundary_value(sign: int, name: str) -> Column:
        return F.max(when(col("sign") == sign, col(name)))

    def session_delta(name: str) -> Column:
        return boundary_value(1, name) - boundary_value(-1, name)

    n_points = session_delta("n")
    subtotals = [
        session_delta(name).cast("double") * _MAGNITUDE_STEP**m
        for name, m in sum_cols.items()
    ]
    return (
        timeline.filter(col("sign").isNotNull())
        .groupBy("session_id")
        .agg(
            n_points.alias("n_points"),
            when(n_points > 0, boundary_value(-1, "next_ts")).alias("first_ts"),
            when(n_points > 0, boundary_value(1, "previous_ts")).alias("last_ts"),
            try_divide(sum(subtotals, lit(0.0)), n_points).alias("avg_sentiment"),
        )
    )


def hourly_audience(sessions: DataFrame) -> DataFrame:
    """Count connects, disconnects and peak concurrent viewers per hour with session events.

    An omitted hour implicitly carries forward the ``closing_viewers`` of the last listed hour.
    """
    sign = col("sign")
    ts = col("ts")
    prior_viewers = col("before")
    valid_sessions = sessions.filter(
        "disconnected_at is null or disconnected_at > connected_at"
    )
    event_counts = (
        _session_boundary_events(valid_sessions)
        .filter(ts.isNotNull())
        .groupBy(ts)
        .agg(count_if(sign < 0).alias("came"), count_if(sign > 0).alias("left"))
    )
    delta = col("came") - col("left")
    # The viewer count before an event exactly on the hour belongs to the previous hour.
    peak = greatest(
        prior_viewers + delta, when(ts > floor_time(ts, HOUR), prior_viewers)
    )
    return (
        running_totals(event_counts, [], ["ts"], {"before": RunningTotal("sum", delta)})
        .groupBy(hour_start())
        .agg(
            F.sum("came").alias("n_connects"),
            F.sum("left").alias("n_disconnects"),
            F.max(peak).alias("peak_viewers"),
            max_by(prior_viewers + delta, ts).alias("closing_viewers"),
        )
    )


def _scaled_sentiment(magnitude: int) -> Column:
    value = when(col("magnitude") == magnitude, col("sentiment"))
    return (value / _MAGNITUDE_STEP**magnitude).cast("decimal(24, 17)")


def _session_boundary_events(sessions: DataFrame) -> DataFrame:
    """Explode sessions into start (sign -1) and end (sign 1) events; open ones end at a null ts."""
    start = col("connected_at")
    end = col("disconnected_at")
    boundaries = create_map(
        lit(-1), start, lit(1), when(end < start, start).otherwise(end)
    )
    return sessions.select("session_id", explode(boundaries).alias("sign", "ts"))
