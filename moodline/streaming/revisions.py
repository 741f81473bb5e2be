"""Prune reads to the stored rows a batch can affect, so its cost does not grow with history."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from moodline.functions.clock import HOUR, floor_time, to_microseconds, shift_timestamp
from moodline.operators.tuning import fits_broadcast
from moodline.session import cached
from moodline.sources.tables import KeyedTable, RowFilter

# Maximum time ranges per pushdown filter. If a batch has more, the closest ranges are merged.
_MAX_TIME_RANGES = 12

_MARGINS_PER_BUCKET = 4


class AffectedRanges:
    """The keys and time ranges of a batch whose rows span from column ``first`` to ``last``.

    A few late rows widen only their own time ranges. The rows are read more than once, so they
    should be cached.
    """

    def __init__(self, rows: DataFrame, first: str, last: str | None = None):
        self._rows = rows
        self._first = first
        self._last = last or first
        bounds = unix_micros(F.min(self._first)), unix_micros(F.max(self._last))
        hourly_stats = (
            rows.groupBy(floor_time(first, HOUR)).agg(*bounds, count("*")).collect()
        )
        self._stretches = _coalesce_time_ranges(
            sorted(stats[1:3] for stats in hourly_stats)
        )
        self._n_rows = sum(stats[3] for stats in hourly_stats)

    def __bool__(self) -> bool:
        return self._n_rows > 0

    def start(self) -> Column:
        """Return the batch's earliest timestamp. The batch must not be empty."""
        return _timestamp_literal(self._stretches[0][0])

    def meets(
        self, first: Column, last: Column, margin: timedelta = timedelta(0)
    ) -> Column:
        """Build a pushdown predicate for intervals that may be within ``margin`` of a batch row."""
        predicates = [
            (last >= _timestamp_literal(start - to_microseconds(margin)))
            & (first <= _timestamp_literal(end + to_microseconds(margin)))
            for start, end in self._stretches
        ]
        return reduce(or_, predicates, lit(False))

    def as_side(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if the batch is small. Assumes at most two rows per batch row."""
        return broadcast(df) if fits_broadcast(2 * self._n_rows) else df

    def same(self, keys: Sequence[str]) -> RowFilter:
        """Build a filter for stored rows matching the batch on ``keys``, which include the time."""
        in_range = self.meets(col(self._first), col(self._last))
        batch_keys = self.as_side(self._rows.select(*keys))
        return lambda stored: stored.filter(in_range).join(
            batch_keys, list(keys), "semi"
        )

    def near(self, keys: Sequence[str], margin: timedelta) -> RowFilter:
        """Build a filter for stored rows within ``margin`` of the batch, by key and time bucket."""
        first = col(self._first)
        last = col(self._last)
        since, until = col("_since"), col("_until")
        bucket_width = _MARGINS_PER_BUCKET * margin + timedelta(microseconds=1)

        def explode_buckets(start: Column, end: Column) -> Column:
            bounds = (unix_micros(floor_time(ts, bucket_width)) for ts in (start, end))
            return explode(sequence(*bounds, lit(to_microseconds(bucket_width))))

        batch_ranges = (
            self._rows.withColumns(
                {
                    "_since": shift_timestamp(first, -margin),
                    "_until": shift_timestamp(last, margin),
                }
            )
            .withColumn("_cell", explode_buckets(since, until))
            .groupBy(*keys, "_cell")
            .agg(F.min(since).alias("_since"), F.max(until).alias("_until"))
        )

        def filter_nearby(stored: DataFrame) -> DataFrame:
            matched = (
                stored.filter(self.meets(first, last, margin))
                .withColumn("_cell", explode_buckets(first, last))
                .join(self.as_side(batch_ranges), [*keys, "_cell"])
                .filter((last >= since) & (first <= until))
                .select(stored.columns)
            )
            return matched if self._first == self._last else matched.distinct()

        return filter_nearby


def _timestamp_literal(epoch_micros: int) -> Column:
    return timestamp_micros(lit(epoch_micros))


def _coalesce_time_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``_MAX_TIME_RANGES``, splitting at the widest gaps."""
    if not ranges:
        return []
    starts, ends = zip(*ranges)
    max_ends = list(accumulate(ends, max))
    split_indices = heapq.nlargest(
        _MAX_TIME_RANGES - 1,
        range(1, len(ranges)),
        key=lambda i: starts[i] - max_ends[i - 1],
    )
    return [
        (starts[a], max_ends[b - 1])
        for a, b in pairwise([0, *sorted(split_indices), len(ranges)])
    ]


@contextmanager
def folded(table: KeyedTable, changes: DataFrame, batch_id: int) -> Iterator[DataFrame]:
    """Upsert a batch into a table with a ``time`` column and yield the merged rows for its keys."""
    with cached(changes):
        affected = AffectedRanges(changes, table.time)
        table.upsert(changes, batch_id)
        yield table.read(before=batch_id + 1, only=affected.same(table.key))


@contextmanager
def unseen(seen: KeyedTable, rows: DataFrame, batch_id: int) -> Iterator[DataFrame]:
    """Yield the distinct rows whose key is in no earlier batch, and upsert them into ``seen``."""
    with cached(rows.distinct()) as batch_rows:
        existing_rows = seen.read(
            before=batch_id, only=AffectedRanges(batch_rows, seen.time).same(seen.key)
        )
        with cached(batch_rows.join(existing_rows, list(seen.key), "anti")) as new_rows:
            seen.upsert(new_rows, batch_id)
            yield new_rows
