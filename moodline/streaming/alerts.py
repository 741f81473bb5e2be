"""Alerts on low mean sentiment that stay correct when data arrives out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.clock import MINUTE, floor_time
from moodline.operators.alerts import find_alerts, number_alerts
from moodline.operators.records import RECORD_ID, TIME_ORDER, parse_valid_scores
from moodline.session import cached, materialize
from moodline.sources.archive import Archive
from moodline.sources.tables import KeyedTable, RowFilter
from moodline.streaming.revisions import AffectedRanges
from moodline.streaming.runner import RunConfig

_POSITION_TYPE = "struct<ts: timestamp, partition_no: bigint, msg_offset: bigint>"


def alerts_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of open and closed alerts. A row with an ``n`` of -1 retracts an alert."""
    schema = f"""
        topic string, opened_at timestamp, closed_at timestamp, n_points bigint, low double,
        opened_by {_POSITION_TYPE}, n bigint"""
    key = ["topic", "opened_at", "closed_at", "n_points", "low", "opened_by"]
    path = f"{run.folder}/alerts"
    return KeyedTable(
        spark, path, schema, key, {"n": F.sum}, drop_zero="n", time="opened_at"
    )


def read_alerts(spark: SparkSession, run: RunConfig) -> DataFrame:
    """Return the stored alerts, numbered on read so that a late alert forces no rewrite."""
    return number_alerts(alerts_table(spark, run).read())


def _points_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    schema = "topic string, partition_no bigint, msg_offset bigint, ts timestamp, sentiment double"
    return KeyedTable(
        spark, f"{run.folder}/points", schema, [*RECORD_ID, "ts"], time="ts"
    )


def _minutes_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of point positions per topic and minute.

    Each row holds the last point, and the first and last clearing points (those that would close
    an open alert).
    """
    schema = f"""
        topic string, minute timestamp, last {_POSITION_TYPE}, first_clear {_POSITION_TYPE}, last_clear {_POSITION_TYPE}"""
    key = ["topic", "minute"]
    aggregates = {"last": F.max, "first_clear": F.min, "last_clear": F.max}
    return KeyedTable(
        spark, f"{run.folder}/minutes", schema, key, aggregates, time="minute"
    )


def _recompute_start_positions(
    new_points: DataFrame, alerts: KeyedTable, batch_id: int
) -> DataFrame:
    """Return the position to recompute each topic from.

    This is its earliest new point, or the start of the alert that contains that point.
    """
    opened_at = col("opened_at")
    closed_at = col("closed_at")
    may_overlap = closed_at.isNull() | AffectedRanges(new_points, "ts").meets(
        opened_at, closed_at
    )
    candidate_alerts = alerts.read(batch_id, lambda df: df.filter(may_overlap))
    not_yet_closed = closed_at.isNull() | (closed_at >= col("earliest.ts"))
    return (
        new_points.groupBy("topic")
        .agg(F.min(struct(*TIME_ORDER)).alias("earliest"))
        .join(candidate_alerts, "topic", "left")
        .groupBy("topic", "earliest")
        .agg(
            least("earliest", F.min(when(not_yet_closed, col("opened_by")))).alias(
                "resume"
            )
        )
        .select(
            "topic", "resume", floor_time("resume.ts", MINUTE).alias("first_minute")
        )
    )


def _minutes_to_recompute(minutes: DataFrame, new_points: DataFrame) -> DataFrame:
    """Return the minutes with new points, extended both ways to the nearest clearing point.

    Within each minute, points at or before ``until`` or at or after ``since`` need reprocessing.
    """
    asc_window, desc_window = (
        Window.partitionBy("topic").orderBy(order)
        for order in (asc("minute"), desc("minute"))
    )
    preceding_rows = Window.unboundedPreceding, -1
    prev_clear = greatest(
        F.max("last_clear").over(asc_window.rowsBetween(*preceding_rows)), "resume"
    )
    next_clear = coalesce(
        F.min("first_clear").over(desc_window.rowsBetween(*preceding_rows)),
        F.max("last").over(desc_window),
    )
    updated_minutes = new_points.select(
        "topic", "minute", lit(True).alias("is_new")
    ).distinct()
    is_new, minute = col("is_new"), col("minute")
    return (
        minutes.filter(minute >= col("first_minute"))
        .join(updated_minutes, ["topic", "minute"], "left")
        .withColumns(
            {"since": when(is_new, prev_clear), "until": when(is_new, next_clear)}
        )
        .withColumns(
            {
                "since": F.min("since").over(desc_window),
                "until": F.max("until").over(asc_window),
            }
        )
        .filter(
            (minute <= col("until.ts")) | (minute >= floor_time("since.ts", MINUTE))
        )
        .select("topic", "minute", "resume", "since", "until")
    )


def _minute_range_filter(
    minutes: DataFrame, affected_ranges: AffectedRanges, ts: Column, position: Column
) -> RowFilter:
    in_range = (position <= col("until")) | (position >= col("since"))
    return lambda df: (
        df.filter(affected_ranges.meets(ts, ts, MINUTE))
        .withColumn("minute", floor_time(ts, MINUTE))
        .join(affected_ranges.as_side(minutes), ["topic", "minute"])
        .filter(in_range & (position >= col("resume")))
    )


def start_alerts(
    records: DataFrame, run: RunConfig, *, open_below: float, close_at: float
) -> StreamingQuery:
    """Start a query that maintains :func:`alerts_table` from a stream of published means.

    A late point can move, split or add alerts, but has no effect past a clearing point. Points
    are therefore stored, and each batch recomputes only the ranges between the clearing points
    that surround its new points.
    """
    position = struct(*TIME_ORDER)
    clear_position = when(col("sentiment") >= close_at, position)
    summary_cols = {
        "last": position,
        "first_clear": clear_position,
        "last_clear": clear_position,
    }

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        table_factories = _points_table, _minutes_table, alerts_table
        points, minutes, alerts = (
            factory(batch.sparkSession, run) for factory in table_factories
        )
        with cached(batch.withColumn("minute", floor_time("ts", MINUTE))) as new_points:
            start_positions = materialize(
                _recompute_start_positions(new_points, alerts, batch_id)
            )
            if not (start_ranges := AffectedRanges(start_positions, "first_minute")):
                return
            points.merge(new_points, batch_id)
            minutes.merge(new_points.withColumns(summary_cols), batch_id)
            is_recent = col("minute") >= start_ranges.start()
            recent_minutes = minutes.read(batch_id + 1, lambda df: df.filter(is_recent))
            recent_minutes = recent_minutes.join(
                start_ranges.as_side(start_positions), "topic"
            )
            affected_minutes = materialize(
                _minutes_to_recompute(recent_minutes, new_points)
            )

        affected_ranges = AffectedRanges(affected_minutes, "minute")
        affected_points = points.read(
            batch_id + 1,
            _minute_range_filter(
                affected_minutes, affected_ranges, col("ts"), position
            ),
        )
        new_alerts = find_alerts(affected_points, open_below, close_at).withColumn(
            "n", lit(1)
        )
        alert_start_cols = col("opened_at"), col("opened_by")
        stale_alerts = alerts.read(
            batch_id,
            _minute_range_filter(affected_minutes, affected_ranges, *alert_start_cols),
        )
        alerts.merge(
            new_alerts.unionByName(stale_alerts.withColumn("n", lit(-1))), batch_id
        )

    return run.for_each_batch(parse_valid_scores(records), update_alerts)


def stream_sentiment_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    open_below: float = 0.4,
    close_at: float = 0.5,
    output: str | None = None,
) -> DataFrame:
    """Alert when a monitor's mean drops below ``open_below``, until it recovers to ``close_at``."""
    run = RunConfig.to_end(spark, output)
    records = (
        Archive(spark, data_dir).log("average_messages").subscribe("*", run.checkpoint)
    )
    start_alerts(
        records, run, open_below=open_below, close_at=close_at
    ).awaitTermination()
    return read_alerts(spark, run)
