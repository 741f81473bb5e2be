"""Completeness and timeliness checks for ingested data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from moodline import defaults
from moodline.functions.clock import SECOND, floor_time, to_microseconds
from moodline.operators.ordered import RunningTotal, running_totals

# Offsets are aggregated by narrow range, then by wide range, so no sort exceeds 2 ** 24 rows.
_NARROW_BITS, _WIDE_BITS = 16, 40

# A narrow range is skewed when duplicates push its row count more than 20% above its width.
_MAX_RANGE_ROWS = 2**_NARROW_BITS * 6 // 5


def audit_offsets(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count redelivered, missing and out-of-order records per partition identified by ``keys``.

    Keys and offsets are counted eagerly to choose the plan, so ``records`` should be materialized.
    """
    offset = col("msg_offset")
    zero = lit(0).cast("long")
    spans = _deduplicate_in_ranges(records, keys).withColumns(
        {
            "first_offset": offset,
            "last_offset": offset,
            "first_ts": col("ts"),
            "last_ts": col("ts"),
            "n_records": zero + 1,
            "n_gaps": zero,
            "n_backward": zero,
        }
    )
    spans = _merge_spans(spans, [*keys, "_range"])
    wide_range_spans = spans.withColumn(
        "_range", shiftright("first_offset", _WIDE_BITS)
    )
    spans = _merge_spans(wide_range_spans, [*keys, "_range"])
    n_records = col("n_records")
    return _merge_spans(spans, keys).select(
        *keys,
        n_records,
        (col("n_rows") - n_records).alias("n_redelivered"),
        "first_offset",
        "last_offset",
        (col("last_offset") - col("first_offset") - n_records + 1).alias("n_missing"),
        "n_gaps",
        "n_backward",
    )


def _deduplicate_in_ranges(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate records, keeping the earliest ts and n_rows, sorted within each narrow _range.

    Duplicates share a range, so one shuffle and one sort both deduplicate and order the records.
    If a range is skewed, they are aggregated first so that no single task receives all of them.
    """
    range_id = shiftright("msg_offset", _NARROW_BITS)
    record_keys = [*keys, "_range", "msg_offset"]

    def partition_by_range(df: DataFrame) -> DataFrame:
        return df.repartition(*keys, range_id).withColumn("_range", range_id)

    if _has_skewed_range(records, [*keys, range_id]):
        deduplicated = records.groupBy(*keys, "msg_offset").agg(
            F.min("ts").alias("ts"), count("*").alias("n_rows")
        )
        return partition_by_range(deduplicated).sortWithinPartitions(*record_keys)

    record_window = Window.partitionBy(*record_keys).orderBy(asc_nulls_last("ts"))
    unbounded_window = record_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dedup_columns = {
        "copy_no": row_number().over(record_window),
        "n_rows": count("*").over(unbounded_window),
    }
    partitioned = partition_by_range(records.select(*keys, "msg_offset", "ts"))
    return partitioned.withColumns(dedup_columns).filter("copy_no = 1").drop("copy_no")


def _has_skewed_range(df: DataFrame, range_keys: Sequence[str | Column]) -> bool:
    """Check whether any range has too many rows. Grouping by hash is cheaper but may overcount."""
    sizes = df.groupBy(xxhash64(*range_keys)).count()
    return not sizes.filter(col("count") > _MAX_RANGE_ROWS).isEmpty()


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge offset spans per key, counting gaps and out-of-order timestamps between spans."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    boundary_checks = {
        "skips": col("first_offset") > F.lag("last_offset").over(offset_window) + 1,
        "steps_back": col("first_ts") < F.lag("last_ts").over(offset_window),
    }
    return (
        spans.withColumns(boundary_checks)
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_records").alias("n_records"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            min_by("first_ts", "first_offset").alias("first_ts"),
            max_by("last_ts", "last_offset").alias("last_ts"),
            (F.sum("n_gaps") + count_if("skips")).alias("n_gaps"),
            (F.sum("n_backward") + count_if("steps_back")).alias("n_backward"),
        )
    )


def count_late_rows_by_delay(
    posts: DataFrame, delays_seconds: Sequence[int], window: timedelta = defaults.WINDOW
) -> DataFrame:
    """For each watermark delay, count the rows that would be dropped and the windows affected.

    A row's lag is how far its ts falls behind the maximum ts received before it.
    """
    arrivals = posts.groupBy("received_at", "ts").agg(count("*").alias("n"))
    # Break received_at ties by ascending ts so simultaneous arrivals cannot make each other late.
    running_max_ts = {"newest": RunningTotal("max", col("ts"))}
    with_max_ts = running_totals(arrivals, [], ["received_at", "ts"], running_max_ts)
    lag = unix_micros("newest") - unix_micros("ts")

    late_columns = {delay: f"late_{delay}" for delay in delays_seconds}
    window_counts = with_max_ts.groupBy(floor_time("ts", window)).agg(
        F.sum("n").alias("n"),
        *[
            F.sum(when(lag > to_microseconds(delay * SECOND), col("n"))).alias(name)
            for delay, name in late_columns.items()
        ],
    )
    delay_summaries = [
        struct(
            lit(delay).alias("delay_seconds"),
            coalesce(F.sum("n"), lit(0)).alias("n"),
            coalesce(F.sum(name), lit(0)).alias("n_late"),
            count(name).alias("n_windows"),
        )
        for delay, name in late_columns.items()
    ]
    return window_counts.agg(array(delay_summaries).alias("budgets")).select(
        inline("budgets")
    )
