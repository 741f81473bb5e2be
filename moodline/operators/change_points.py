"""Split a topic's history into periods of stable sentiment using binary segmentation."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodline.operators.ordered import preaggregate_runs
from moodline.operators.windows import count_and_total

# Gains within this relative tolerance are ties; they differ only by float summation order.
_TIE_TOLERANCE = 1e-12

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_PERIOD_SCHEMA = "topic string, first_ts timestamp, last_ts timestamp, n bigint, avg_sentiment double"


def segment_by_change_points(
    scores: DataFrame, bucket_size: timedelta, min_scores: int, min_gain: float
) -> DataFrame:
    """Recursively split each topic at its best change point until no split qualifies.

    Splits fall on multiples of ``bucket_size`` and leave at least ``min_scores`` on each side.
    A split's gain, the reduction in the sum of squared deviations, must exceed ``min_gain``.

    Spark pre-aggregates the scores to one total per time bucket, so the search size depends on
    the time range (52,560 ten-minute buckets per year) rather than on the data volume.
    """

    def find_best_split(counts: np.ndarray, totals: np.ndarray) -> int | None:
        n_left = np.cumsum(counts)[:-1]
        n_right = np.cumsum(counts[::-1])[::-1][1:]
        sum_left = np.cumsum(totals)[:-1]
        sum_right = np.cumsum(totals[::-1])[::-1][1:]
        gains = (
            n_left
            * n_right
            / counts.sum()
            * (sum_left / n_left - sum_right / n_right) ** 2
        )
        gains[np.minimum(n_left, n_right) < min_scores] = -np.inf
        best_gain = gains.max(initial=-np.inf)
        if not best_gain > min_gain * (1 + _TIE_TOLERANCE):
            return None
        return int(np.argmax(gains >= best_gain * (1 - _TIE_TOLERANCE))) + 1

    def segment_topic(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by("first_ts")
        counts = buckets["n"].to_numpy()
        totals = buckets["total"].to_numpy()
        periods, pending = [], [(0, len(buckets))]
        while pending:
            start, end = pending.pop()
            if split := find_best_split(
                counts[start:end].astype(float), totals[start:end]
            ):
                pending += [(start, start + split), (start + split, end)]
            else:
                periods.append((start, end))
        starts, ends = np.array(sorted(periods)).T
        n = np.add.reduceat(counts, starts)
        return pa.table(
            {
                "topic": buckets["topic"].take(starts),
                "first_ts": buckets["first_ts"].take(starts).cast(_TIMESTAMP_TYPE),
                "last_ts": buckets["last_ts"].take(ends - 1).cast(_TIMESTAMP_TYPE),
                "n": n,
                "avg_sentiment": np.add.reduceat(totals, starts) / n,
            }
        )

    buckets = preaggregate_runs(scores, ["topic"], bucket_size, *count_and_total())
    return buckets.groupBy("topic").applyInArrow(segment_topic, _PERIOD_SCHEMA)
