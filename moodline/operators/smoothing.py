"""Compute an exact exponentially weighted moving average (EWMA) in parallel.

Each series is split into blocks that are smoothed independently. Because the recurrence is linear,
the exact result differs from the block-local one only by a correction for the level carried over
from the previous block, which decays at a known rate.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from moodline.operators.records import TIME_ORDER
from moodline.session import materialize


def smooth(points: DataFrame, alpha: float) -> DataFrame:
    """Add ``smoothed``: the EWMA of sentiment per topic, with smoothing factor ``alpha``."""
    if not 0 < alpha <= 1:
        raise ValueError("The weight must lie in (0, 1].")
    order = ["topic", *TIME_ORDER]
    sorted_df = points.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = materialize(
        _smooth_blocks(sorted_df, alpha).withColumn("block", spark_partition_id())
    )
    decayed_correction = coalesce("correction", lit(0.0)) * F.pow(
        lit(1 - alpha), "step"
    )
    return blocks.join(
        _block_corrections(blocks, alpha), ["topic", "block"], "left"
    ).select(*points.columns, (col("level") + decayed_correction).alias("smoothed"))


def _smooth_blocks(sorted_df: DataFrame, alpha: float) -> DataFrame:
    """Add the row number (``step``) and local EWMA (``level``) per topic and sorted partition."""

    def smooth_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_topic, last_step, last_level = None, 0, 0.0
        for batch in batches:
            values = batch["sentiment"].copy()
            is_same_topic = batch["topic"] == last_topic
            if is_same_topic.iloc[0]:
                values.iloc[0] = alpha * values.iloc[0] + (1 - alpha) * last_level
            by_topic = values.groupby(batch["topic"], sort=False)
            batch["step"] = by_topic.cumcount() + 1 + is_same_topic * last_step
            batch["level"] = by_topic.ewm(alpha=alpha, adjust=False).mean().droplevel(0)
            last_topic, last_step, last_level = batch[["topic", "step", "level"]].iloc[
                -1
            ]
            yield batch

    # Pass epoch microseconds: pandas would get local times, which are ambiguous when DST ends.
    epoch_df = sorted_df.withColumn("ts", unix_micros("ts"))
    schema = (
        StructType(list(epoch_df.schema)).add("step", "long").add("level", "double")
    )
    return epoch_df.mapInPandas(smooth_partition, schema).withColumn(
        "ts", timestamp_micros("ts")
    )


def _block_corrections(blocks: DataFrame, alpha: float) -> DataFrame:
    """Compute per-block corrections for topics that span multiple blocks.

    The correction is the exact EWMA entering the block minus the block's first value, which was
    used to initialize its local EWMA.
    """

    def propagate_corrections(summaries: pd.DataFrame) -> pd.DataFrame:
        summaries = summaries.sort_values("block")
        corrections = []
        level = summaries["opening"].iloc[0]
        for block in summaries.itertuples():
            corrections.append(level - block.opening)
            level = block.closing + corrections[-1] * (1 - alpha) ** block.steps
        return summaries[["topic", "block"]].assign(correction=corrections)

    return (
        blocks.groupBy("topic", "block")
        .agg(
            min_by("level", "step").alias("opening"),
            max_by("level", "step").alias("closing"),
            F.max("step").alias("steps"),
        )
        .withColumn("n_blocks", count("*").over(Window.partitionBy("topic")))
        .where(col("n_blocks") > 1)
        .groupBy("topic")
        .applyInPandas(
            propagate_corrections, "topic string, block int, correction double"
        )
    )
