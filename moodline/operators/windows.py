"""Means of ``sentiment`` over time windows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_pop,
    window,
)

from moodline import defaults
from moodline.functions.clock import HOUR, floor_time, interval, shift_timestamp
from moodline.functions.valence import rescale, to_fixed_point
from moodline.operators.ordered import RunningTotal, running_totals

NEUTRAL = 0.5


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned windows [start, end), tumbling unless ``slide`` is shorter than ``length``.

    ``max_delay`` sets the watermark: a stream evicts windows that far behind its latest event time
    and may drop late rows. Without it, every row is counted and window state is never evicted.
    """

    length: timedelta = defaults.WINDOW
    slide: timedelta | None = None
    max_delay: timedelta | None = None

    def __post_init__(self):
        if not timedelta(0) < self.step <= self.length:
            raise ValueError(
                "Windows must advance by more than 0 and at most their length."
            )

    @property
    def step(self) -> timedelta:
        """The interval between consecutive window starts."""
        return self.length if self.slide is None else self.slide

    @property
    def n_panes(self) -> int:
        """The number of panes per window. The length must be a multiple of the step."""
        if self.length % self.step:
            raise ValueError("The windows' length must be a multiple of their slide.")
        return self.length // self.step

    def first_end(self, time: str) -> Column:
        """Return the ``window_end`` of the earliest pane-aligned window that contains a row."""
        return shift_timestamp(floor_time(time, self.step), self.step).alias(
            "window_end"
        )

    def of(self, time: str) -> Column:
        """Return the ``window`` struct(s) of a row, for grouping."""
        return window(time, interval(self.length), interval(self.step))


DEFAULT_WINDOWS = Windows()


def count_and_total() -> list[Column]:
    """Return the sentiment aggregates ``n`` and ``total``. Unlike means, these are additive."""
    return [count("sentiment").alias("n"), F.sum("sentiment").alias("total")]


def count_and_mean() -> list[Column]:
    """Return the sentiment aggregates ``n`` and ``avg_sentiment``."""
    return [count("sentiment").alias("n"), avg("sentiment").alias("avg_sentiment")]


def pooled_count_and_mean() -> list[Column]:
    """Merge the partial aggregates ``n`` and ``total`` into ``n`` and ``avg_sentiment``."""
    return [F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("avg_sentiment")]


def weighted_mean_by(count_col: str) -> Callable[[str], Column]:
    """Return a function that averages means weighted by ``count_col``; null if it sums to 0."""
    return lambda mean: try_divide(F.sum(col(mean) * col(count_col)), F.sum(count_col))


def exact_total() -> Column:
    """Return the aggregate ``total_e4``: the exact sum of compound scores, in ten-thousandths."""
    return F.sum(to_fixed_point(col("compound"))).alias("total_e4")


def exact_mean(total_e4: str = "total_e4", n: str = "n") -> Column:
    """Compute the mean sentiment from an :func:`exact_total`; null if the count is 0."""
    return rescale(try_divide(total_e4, n) / 10_000)


def hour_start() -> Column:
    """Truncate ``ts`` to the UTC hour, for grouping."""
    return floor_time("ts", HOUR).alias("hour_start")


def window_means(
    df: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    keys: Sequence[str] = (),
    time: str = "ts",
) -> DataFrame:
    """Compute count, sum and mean per key and window, omitting windows without any sentiment."""
    if windows.max_delay is not None:
        df = df.withWatermark(time, interval(windows.max_delay))
    return (
        df.groupBy(*keys, windows.of(time))
        .agg(*count_and_total())
        .filter(col("n") > 0)
        .select(
            *keys,
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "n",
            "total",
            (col("total") / col("n")).alias("avg_sentiment"),
        )
    )


def timeline_points(means: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert window means to chart points, each timestamped at the end of its window."""
    return means.select(
        col("window_end").alias("ts"),
        *extra_cols,
        "n",
        col("avg_sentiment").alias("sentiment"),
    )


def explode_to_following_buckets(
    buckets: DataFrame, time: str, step: timedelta, n_steps: int
) -> DataFrame:
    """Explode each time bucket into itself and the next ``n_steps``, with its ``age`` in steps.

    Grouping by the time column then gives a trailing-window aggregate without sorting any key's
    full history in a single partition.
    """
    exploded = buckets.withColumn("age", explode(sequence(lit(0), lit(n_steps))))
    return exploded.withColumn(time, shift_timestamp(time, step, col("age")))


def long_window_means(
    df: DataFrame, windows: Windows, keys: Sequence[str]
) -> DataFrame:
    """Compute count and mean per key and ``window_end`` for heavily overlapping sliding windows.

    Rows are pre-aggregated into panes one slide long, so only panes are replicated per window.
    """
    panes = df.groupBy(*keys, windows.first_end("ts")).agg(*count_and_total())
    # Co-locate adjacent panes so their copies are partially aggregated before the next shuffle.
    panes = panes.repartition(*keys, floor_time("window_end", 8 * windows.length))
    exploded = explode_to_following_buckets(
        panes, "window_end", windows.step, windows.n_panes - 1
    )
    return exploded.groupBy(*keys, "window_end").agg(*pooled_count_and_mean())


def chart_errors(scores: DataFrame, window_seconds: Sequence[int]) -> DataFrame:
    """Compute the RMSE of scores against the mean displayed at the time, per topic and window size.

    The displayed mean is that of the previous non-empty window, or neutral if there is none. Scores
    are pre-aggregated to each window's count, mean and variance, which determine its squared error.
    """
    keys = ["topic", "window_seconds"]
    n = col("n")
    mean = col("avg_sentiment")
    ts_us = unix_micros("ts")
    start = ts_us - pmod(ts_us, col("window_seconds").cast("long") * 1_000_000)
    window_stats = (
        scores.withColumn("window_seconds", explode(lit(sorted(set(window_seconds)))))
        .groupBy(*keys, start.alias("start"))
        .agg(*count_and_mean(), var_pop("sentiment").alias("variance"))
    )
    previous = {"previous": RunningTotal("max", struct("start", mean))}
    bias = mean - coalesce("previous.avg_sentiment", lit(NEUTRAL))
    return (
        running_totals(window_stats, keys, ["start"], previous)
        .groupBy(keys)
        .agg(
            count("*").alias("n_windows"),
            F.sum(n).alias("n"),
            sqrt(F.sum(n * (col("variance") + bias * bias)) / F.sum(n)).alias("rmse"),
        )
    )
