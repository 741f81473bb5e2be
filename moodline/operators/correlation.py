"""Compute pairwise correlations between hourly term series using matrix tiling.

A self-join on the hour would shuffle one row per term pair per hour. Instead, the term-by-hour
matrix is split into tiles of bounded size, and each task reduces two tiles to a few statistical
moments per term pair.
"""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    unix_seconds,
    when,
    xxhash64,
)

from moodline.functions.clock import floor_time
from moodline.session import materialize

# A series with a smaller range is treated as constant, so its correlation is undefined.
_MIN_RANGE = 1e-9

_MOMENTS_SCHEMA = """
    term_a long, term_b long, n long, comoment double,
    mean_a double, moment_a double, low_a double, high_a double,
    mean_b double, moment_b double, low_b double, high_b double"""


def correlate(
    series: DataFrame,
    min_hours: int,
    tile_terms: int = 128,
    tile_span: timedelta = timedelta(days=128),
) -> DataFrame:
    """Compute the Pearson correlation of each term pair sharing at least ``min_hours`` hours.

    ``series`` must have one ``avg_sentiment`` per (term_id, hour_start).
    """
    series = materialize(series.select("term_id", "hour_start", "avg_sentiment"))
    eligible_terms = series.groupBy("term_id").count().where(col("count") >= min_hours)
    n_bands = max(1, math.ceil(eligible_terms.count() / tile_terms))
    moments = (
        series.join(eligible_terms, "term_id", "semi")
        .select(
            "term_id",
            "avg_sentiment",
            unix_seconds("hour_start").alias("hour"),
            unix_seconds(floor_time("hour_start", tile_span)).alias("span"),
            pmod(xxhash64("term_id"), lit(n_bands)).alias("band"),
            explode(sequence(lit(0), lit(n_bands - 1))).alias("partner"),
        )
        .groupBy("span", least("band", "partner"), greatest("band", "partner"))
        .applyInPandas(_make_tile_moments_fn(), _MOMENTS_SCHEMA)
    )
    return _combine_moments(moments).where(col("n_hours") >= min_hours)


def _make_tile_moments_fn():
    """Build the ``applyInPandas`` function as a closure so it is pickled by value for executors."""

    def center_and_summarize(
        values: np.ndarray, side: str
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        mean = np.nanmean(values, axis=1)
        centered = values - mean[:, None]
        return centered, {
            f"mean_{side}": mean,
            f"moment_{side}": np.nansum(centered**2, axis=1),
            f"low_{side}": np.nanmin(values, axis=1),
            f"high_{side}": np.nanmax(values, axis=1),
        }

    def compute_tile_moments(cells: pd.DataFrame) -> pd.DataFrame:
        matrix = cells.pivot(
            index=["term_id", "band", "partner"], columns="hour", values="avg_sentiment"
        )
        terms, bands, partners = matrix.index.to_frame().to_numpy().T
        values = matrix.to_numpy()
        has_value = matrix.notna().to_numpy()
        results = []
        for i, term in enumerate(terms):
            overlap = has_value & has_value[i]
            pair_mask = (terms > term) & (bands == partners[i]) & overlap.any(axis=1)
            centered_a, stats_a = center_and_summarize(
                np.where(overlap[pair_mask], values[i], np.nan), "a"
            )
            centered_b, stats_b = center_and_summarize(
                np.where(overlap[pair_mask], values[pair_mask], np.nan), "b"
            )
            pair_stats = {
                "term_a": term,
                "term_b": terms[pair_mask],
                "n": overlap[pair_mask].sum(axis=1),
                "comoment": np.nansum(centered_a * centered_b, axis=1),
            }
            results.append(pd.DataFrame(pair_stats | stats_a | stats_b))
        return pd.concat(results)

    return compute_tile_moments


def _combine_moments(moments: DataFrame) -> DataFrame:
    """Merge each pair's per-span moments into a correlation, recentering on its overall means."""
    pair_window = Window.partitionBy("term_a", "term_b")
    n = col("n")
    mean_offsets = {
        f"offset_{side}": col(f"mean_{side}")
        - F.sum(n * col(f"mean_{side}")).over(pair_window) / F.sum(n).over(pair_window)
        for side in "ab"
    }
    a, b = col("offset_a"), col("offset_b")
    comoment = F.sum(col("comoment") + n * a * b)
    moment_product = F.sum(col("moment_a") + n * a * a) * F.sum(
        col("moment_b") + n * b * b
    )
    smaller_range = least(
        F.max("high_a") - F.min("low_a"), F.max("high_b") - F.min("low_b")
    )
    correlation = when(smaller_range >= _MIN_RANGE, comoment / sqrt(moment_product))
    return (
        moments.withColumns(mean_offsets)
        .groupBy("term_a", "term_b")
        .agg(F.sum(n).alias("n_hours"), correlation.alias("correlation"))
    )
