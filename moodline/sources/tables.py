"""Parquet tables with writes that are safe to retry after a failure.

Every write goes to a new directory and is committed once Spark writes its ``_SUCCESS`` marker.
Nothing is overwritten or deleted, so readers never see a partial write, even on object stores,
and a failed rerun leaves the table unchanged. ``superseded`` lists the directories that are
safe to clean up.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from moodline.sources import files

RowFilter = Callable[[DataFrame], DataFrame]


def write_with_success_marker(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a new Parquet directory with a ``_SUCCESS`` marker, even if the cluster disables it."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.partitionBy(*partition_by).parquet(path)


def next_version(spark: SparkSession, folder: str) -> str:
    """Return the path for the next version of a table or model."""
    versions = [
        int(_partition_value(path, "version"))
        for path in files.glob(spark, folder, "version=*")
    ]
    return f"{folder}/version={max(versions, default=0) + 1:08d}"


def latest_version(
    spark: SparkSession, folder: str, marker: str = "_SUCCESS"
) -> str | None:
    """Return the path of the latest version that contains ``marker``, or None."""
    markers = files.glob(spark, folder, f"version=*/{marker}")
    return (
        f"{folder}/version={_partition_value(markers[-1], 'version')}"
        if markers
        else None
    )


def _new_attempt_dir() -> str:
    return f"attempt=a{uuid.uuid4().hex}"


def _commit(df: DataFrame, schema: str, folder: str, *partition_by: str) -> None:
    write_with_success_marker(
        df.to(StructType.fromDDL(schema)),
        f"{folder}/{_new_attempt_dir()}",
        *partition_by,
    )


def _list_commits(spark: SparkSession, path: str, pattern: str) -> list[str]:
    markers = files.glob(spark, path, f"{pattern}/attempt=*/_SUCCESS")
    return [marker.removesuffix("/_SUCCESS") for marker in markers]


def _partition_value(path: str, name: str) -> str:
    """Return the value of the last ``name=value`` component in a path."""
    return path.rpartition(f"/{name}=")[2].partition("/")[0]


def _read(
    spark: SparkSession, schema: str, folders: Collection[str], **options: str
) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*map(files.escape_glob, folders))
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table whose writes are idempotent per batch ID.

    Spark's file stream source ignores ``_SUCCESS`` markers, so when ``streamed`` is set, each
    batch is written to a hidden directory and renamed once it is complete.
    """

    spark: SparkSession
    path: str
    schema: str
    streamed: bool = False

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed."""
        if self.has(batch_id):
            return
        folder = f"{self.path}/batch={batch_id}"
        attempt = _new_attempt_dir()
        if self.streamed:
            write_with_success_marker(
                df.to(StructType.fromDDL(self.schema)), f"{folder}/.{attempt}"
            )
            files.rename(self.spark, f"{folder}/.{attempt}", f"{folder}/{attempt}")
        else:
            _commit(df, self.schema, folder)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return bool(_list_commits(self.spark, self.path, f"batch={batch_id}"))

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        commits = _list_commits(self.spark, self.path, "batch=*")
        return max(
            (int(_partition_value(folder, "batch")) for folder in commits), default=-1
        )

    def read(self, batch_id: int | str = "*") -> DataFrame:
        """Read all committed batches, or only the given one."""
        return read_batches(self.spark, self.path, f"batch={batch_id}", self.schema)


def read_batches(
    spark: SparkSession, path: str, pattern: str, schema: str
) -> DataFrame:
    """Read the committed batches that match a glob pattern, across one or more logs."""
    return _read(spark, schema, _list_commits(spark, path, pattern))


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, updated by a single writer with increasing batch IDs.

    When a key already exists, the columns in ``folds`` are combined by their aggregate function.
    The others come from the row with the highest ``newest_by``, by default the later batch.
    If ``drop_zero`` names a summed column, rows in which it sums to 0 are removed.

    Each batch writes only its changes, as one segment, and segments are merged on read. Every
    ``merge_factor`` segments of similar size are compacted into one, so segment count and write
    amplification grow logarithmically with the number of batches. A factor of 1 rewrites the
    whole table each time, which suits small tables with many readers. If ``time`` names a key
    column, segments are range-sorted by it so that a filter on it skips most of their files.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    folds: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    newest_by: Sequence[str] = ("_batch",)
    drop_zero: str | None = None
    merge_factor: int = 8
    time: str | None = None

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch that has at most one row per key, unless it is already committed."""
        self._apply(changes, batch_id, has_repeats=False)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Like :meth:`upsert`, but the batch may contain duplicate keys."""
        self._apply(changes, batch_id, has_repeats=True)

    def read(
        self, before: int | None = None, only: RowFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        ``only`` filters rows by key before the merge, so excluded rows are never shuffled.
        """
        segments = self._segments(before)
        df = _read(self.spark, self._stored_schema, segments.values())
        df = only(df).select(df.columns) if only and segments else df
        return (self._reduce(df) if len(segments) > 1 else df).drop("_batch")

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return max(self._segments(None), default=-1)

    def superseded(self) -> list[str]:
        """List the directories no longer needed by readers or by a retry of the last batch."""
        segments = self._segments(None)
        last_batch_id = max(segments, default=0)
        retained_dirs = {*segments.values(), *self._segments(last_batch_id).values()}
        attempt_dirs = files.glob(self.spark, self.path, "batch=*/from=*/attempt=*")
        return [
            f
            for f in attempt_dirs
            if f not in retained_dirs
            and int(_partition_value(f, "batch")) < last_batch_id
        ]

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, _batch bigint"

    def _apply(self, df: DataFrame, batch_id: int, has_repeats: bool) -> None:
        if self._segment(batch_id):
            return
        segments = self._segments(batch_id)
        compact_from = self._first_absorbed(batch_id)
        dirs_to_compact = [
            folder for end_id, folder in segments.items() if end_id >= compact_from
        ]
        start_id = max(
            (end_id + 1 for end_id in segments if end_id < compact_from), default=0
        )

        df = df.withColumn("_batch", lit(batch_id))
        if dirs_to_compact:
            existing = _read(self.spark, self._stored_schema, dirs_to_compact)
            df = df.select(existing.columns).unionByName(existing)
        if dirs_to_compact or has_repeats:
            df = self._reduce(df)
        if self.time:
            df = df.orderBy(
                self.time, *(name for name in self.key if name != self.time)
            )
        _commit(
            df, self._stored_schema, f"{self.path}/batch={batch_id}/from={start_id}"
        )

    def _segment(self, end_id: int) -> str | None:
        """Return the path of the committed segment that ends at batch ``end_id``, or None."""
        return next(
            iter(_list_commits(self.spark, self.path, f"batch={end_id}/from=*")), None
        )

    def _segments(self, before: int | None) -> dict[int, str]:
        """Return the segment paths that cover each batch exactly once, keyed by last batch ID.

        Each path includes its first batch ID, so a writer can find them without listing the table.
        """
        if before is not None and self._segment(before - 1):
            end_id = before - 1
        else:
            batch_ids = (
                int(_partition_value(f, "batch"))
                for f in files.glob(self.spark, self.path, "batch=*")
            )
            candidate_ids = sorted(
                (n for n in batch_ids if before is None or n < before), reverse=True
            )
            end_id = next(filter(self._segment, candidate_ids), -1)
        segments = {}
        while end_id >= 0:
            if not (folder := self._segment(end_id)):
                raise FileNotFoundError(
                    f"The table at {self.path} has lost batch {end_id}."
                )
            segments[end_id], end_id = folder, int(_partition_value(folder, "from")) - 1
        return segments

    def _first_absorbed(self, batch_id: int) -> int:
        """Return the first batch ID to compact into this batch's segment.

        With a factor of 8, every 8th batch compacts the previous 7, every 64th the previous 63,
        and so on.
        """
        if self.merge_factor == 1:
            return 0
        span = 1
        while (batch_id + 1) % (span * self.merge_factor) == 0:
            span *= self.merge_factor
        return batch_id + 1 - span

    def _reduce(self, df: DataFrame) -> DataFrame:
        sort_key = (
            struct(*self.newest_by) if len(self.newest_by) > 1 else self.newest_by[0]
        )

        def latest_value(name: str) -> Column:
            return max_by(name, sort_key)

        columns = StructType.fromDDL(self._stored_schema).names
        agg_exprs = [
            self.folds.get(c, latest_value)(c).alias(c)
            for c in columns
            if c not in self.key
        ]
        merged = df.groupBy(*self.key).agg(*agg_exprs).select(columns)
        return merged.filter(col(self.drop_zero) != 0) if self.drop_zero else merged


class PartitionedTable:
    """A table partitioned by one column, in which batch jobs replace whole partitions.

    Each write creates a new version of the partitions it contains and leaves the rest unchanged.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition

    def replace(self, df: DataFrame, load: str = "unnamed") -> None:
        """Atomically replace the partitions present in ``df`` and record the load name."""
        versions = [
            int(_partition_value(folder, "version")) for folder in self._versions()
        ]
        folder = f"{self.path}/version={max(versions, default=0) + 1:08d}/load={load}"
        _commit(
            df.hint("rebalance", self.partition), self.schema, folder, self.partition
        )

    def loads(self) -> set[str]:
        """Return the names of all committed loads."""
        return {_partition_value(folder, "load") for folder in self._versions()}

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        latest_dirs = [folders[-1] for folders in self._histories()]
        df = _read(self.spark, self.schema, latest_dirs, basePath=self.path)
        return df.select(StructType.fromDDL(self.schema).names)

    def superseded(self) -> list[str]:
        """List the partition directories that a newer version has replaced."""
        return [folder for folders in self._histories() for folder in folders[:-1]]

    def _histories(self) -> Collection[list[str]]:
        """Return each partition's committed directories, oldest first."""
        commits = set(self._versions())
        histories = defaultdict(list)
        for folder in files.glob(
            self.spark, self.path, f"version=*/*/*/{self.partition}=*"
        ):
            if folder.rpartition("/")[0] in commits:
                histories[_partition_value(folder, self.partition)].append(folder)
        return histories.values()

    def _versions(self) -> list[str]:
        return _list_commits(self.spark, self.path, "version=*/load=*")
