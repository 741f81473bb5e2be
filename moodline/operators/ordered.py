"""Order-dependent operations that avoid sending all of a key's rows to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from moodline.functions.clock import floor_time, shift_timestamp
from moodline.session import materialize

BLOCK_BITS = 17

# Maps each running total type to its aggregate and a function that merges two partial results.
_AGGREGATE_FUNCTIONS = {
    "sum": (
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    ),
    "max": (F.max, greatest),
    "min": (F.min, least),
}

_GAPS_PER_BUCKET = 1024


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked in ``place``. Tasks shuffle only their top k."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


@dataclass(frozen=True)
class RunningTotal:
    """An aggregate of ``value`` over all preceding rows, or all following rows if ``ahead``.

    The current row is excluded. For an empty frame, sum is 0 and min and max are null.
    """

    fold: Literal["sum", "max", "min"]
    value: Column
    ahead: bool = False

    def frame(self, partition_cols: Sequence[str], order: str) -> WindowSpec:
        """Return the window spec that selects the rows to aggregate within a partition."""
        window = Window.partitionBy(*partition_cols).orderBy(
            desc(order) if self.ahead else order
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: dict[str, RunningTotal],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add running totals per key, equivalent to a window aggregate but robust to key skew.

    Rows are globally sorted and split into blocks of at most ``2 ** block_bits`` rows. Each block
    is scanned independently, and the per-key window processes only one summary row per block.
    """
    indexed_df = (
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_position", monotonically_increasing_id())
    )
    # Materialize so that positions are stable across both uses below and across task retries.
    blocks = materialize(indexed_df).withColumn(
        "_block", shiftright("_position", block_bits)
    )
    block_keys = [*keys, "_block"]

    block_aggs, carry_cols, result_cols = [], {}, {}
    for name, total in totals.items():
        aggregate, combine = _AGGREGATE_FUNCTIONS[total.fold]
        carry_name = f"_carry_{name}"
        block_aggs.append(aggregate(total.value).alias(carry_name))
        carry_cols[carry_name] = aggregate(carry_name).over(total.frame(keys, "_block"))
        local_total = aggregate(total.value).over(total.frame(block_keys, "_position"))
        result_cols[name] = combine(col(carry_name), local_total)
    carry_df = blocks.groupBy(block_keys).agg(*block_aggs).withColumns(carry_cols)
    return (
        blocks.join(carry_df, block_keys)
        .withColumns(result_cols)
        .drop("_position", "_block", *carry_cols)
    )


def preaggregate_runs(
    df: DataFrame, keys: Sequence[str], gap: timedelta, *sum_exprs: Column
) -> DataFrame:
    """Pre-aggregate rows for :func:`merge_runs` into time buckets of length ``gap``.

    A key's rows within one bucket always belong to the same run.
    """
    return (
        df.groupBy(*keys, floor_time("ts", gap).alias("_cell"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *sum_exprs)
        .drop("_cell")
    )


def merge_runs(runs: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's intervals (first_ts, last_ts) that overlap or are at most ``gap`` apart.

    Other columns are summed. To limit skew, intervals are first merged within time buckets, so
    the final task for a key receives at most its complete runs and one partial run per bucket.
    """
    bucket = floor_time("first_ts", _GAPS_PER_BUCKET * gap)
    partial_runs = _merge_runs_by_key(
        runs.withColumn("_stretch", bucket), [*keys, "_stretch"], gap
    )
    return _merge_runs_by_key(partial_runs.drop("_stretch"), keys, gap)


def _merge_runs_by_key(
    runs: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_ts")
    max_prior_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_cols = [
        name for name in runs.columns if name not in (*keys, "first_ts", "last_ts")
    ]
    return (
        runs.withColumn(
            "_breaks", col("first_ts") > shift_timestamp(max_prior_end, gap)
        )
        .withColumn("_run", count_if("_breaks").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .drop("_run")
    )
