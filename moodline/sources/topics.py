"""Topic sources and sinks, backed by Kafka or by the file system.

Consumers receive rows of :data:`moodline.sources.schemas.RECORD_SCHEMA`. Producers supply ``ts``,
``msg_key``, ``msg_value`` and ``headers``. Delivery is at least once. A topic name that ends in
``*`` matches all topics with that prefix.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import count
from operator import or_
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    monotonically_increasing_id,
    reverse,
    spark_partition_id,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from moodline.operators.tuning import broadcast_if_small
from moodline.sources import files, schemas
from moodline.sources.tables import BatchLog, read_batches

StartPosition = Literal["earliest", "latest"] | datetime

# Default limit on records per core in a Kafka micro-batch; maxOffsetsPerTrigger overrides it.
_RECORDS_PER_CORE = 1_000_000

# The connector cannot set a record's timestamp, so it is sent in this header, in microseconds.
_TIME_HEADER = "moodline.ts"


class TopicSource(Protocol):
    """Interface for consuming records from topics."""

    def subscribe(
        self,
        topics: str | Sequence[str],
        checkpoint: str,
        start: StartPosition = "earliest",
    ) -> DataFrame:
        """Return the topics' records as a single streaming DataFrame.

        If ``start`` is a timestamp, each partition starts at its first record at or after it.
        The start position only applies to the first run with this checkpoint.
        """


class TopicSink(Protocol):
    """Interface for publishing records to topics."""

    def publish(
        self, records: DataFrame, topic: str, producer: str, batch_id: int = 0
    ) -> None:
        """Publish one batch from a producer, raising if the write fails."""


def _normalize_topics(topics: str | Sequence[str]) -> list[str]:
    names = [topics] if isinstance(topics, str) else list(topics)
    if not names or not all(
        re.fullmatch(r"\*|[A-Za-z0-9][\w.-]*\*?", name) for name in names
    ):
        raise ValueError(f"Not a valid choice of topics: {topics!r}")
    return names


def _validate_start_position(start: StartPosition) -> None:
    if not (
        start.tzinfo if isinstance(start, datetime) else start in ("earliest", "latest")
    ):
        raise ValueError(
            f"Start at 'earliest', 'latest' or a moment with a zone, not {start!r}."
        )


def in_topics(topics: str | Sequence[str]) -> Column:
    """Return a predicate that matches records from any of the given topics."""
    topic = col("topic")
    predicates = [
        topic.startswith(n[:-1]) if n.endswith("*") else topic == n
        for n in _normalize_topics(topics)
    ]
    return reduce(or_, predicates)


class TopicLog:
    """A Parquet file or directory of records captured from any number of topics."""

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int | None = None):
        self.spark = spark
        self.path = path
        self.batch_bytes = batch_bytes

    def read(self, topics: str | Sequence[str] = "*") -> DataFrame:
        """Read all records currently in the given topics."""
        reader = self.spark.read.schema(schemas.RECORD_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(files.escape_glob(self.path)).filter(in_topics(topics))

    def subscribe(
        self,
        topics: str | Sequence[str],
        checkpoint: str,
        start: StartPosition = "earliest",
    ) -> DataFrame:
        """See :meth:`TopicSource.subscribe`."""
        _validate_start_position(start)
        records = files.stream_parquet(
            self.spark, self._pattern(topics), schemas.RECORD_SCHEMA, self.batch_bytes
        ).filter(in_topics(topics))
        if start == "earliest":
            return records
        start_offsets = broadcast_if_small(
            self._start_offsets(topics, checkpoint, start)
        )
        return (
            records.join(start_offsets, ["topic", "partition_no"], "left")
            .filter(
                col("first_offset").isNull()
                | (col("msg_offset") >= col("first_offset"))
            )
            .drop("first_offset")
        )

    def _start_offsets(
        self, topics: str | Sequence[str], checkpoint: str, start: StartPosition
    ) -> DataFrame:
        """Return the starting offset of each known partition.

        The offsets are stored with the checkpoint so that a restart skips no records.
        """
        first_offset = F.max("msg_offset") + 1
        if isinstance(start, datetime):
            first_offset = coalesce(
                F.min(when(col("ts") >= start, col("msg_offset"))), first_offset
            )
        schema = "topic string, partition_no bigint, first_offset bigint"
        offset_log = BatchLog(self.spark, f"{checkpoint}/start-offsets", schema)
        partitions = self.read(topics).groupBy("topic", "partition_no")
        offset_log.append(partitions.agg(first_offset.alias("first_offset")), 0)
        return offset_log.read()

    def _pattern(self, topics: str | Sequence[str]) -> str:
        return files.watch_pattern(self.path)


class FolderTopics(TopicLog):
    """File-backed topics, one subdirectory each, for running the jobs without a broker."""

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int | None = None):
        super().__init__(spark, path, batch_bytes)
        self._turns: dict[str, Iterator[int]] = {}

    def publish(
        self, records: DataFrame, topic: str, producer: str, batch_id: int = 0
    ) -> None:
        """See :meth:`TopicSink.publish`. Offsets increase with each batch, across all producers."""
        row_bits = 33
        row_index = monotonically_increasing_id().bitwiseAND((1 << row_bits) - 1)
        records_with_offsets = records.withColumns(
            {
                "topic": lit(_normalize_topics(topic)[0]),
                "partition_no": spark_partition_id(),
                "msg_offset": row_index + (self._take_turn(topic) << row_bits),
            }
        )
        folder = (
            f"{self.path}/{topic}/{hashlib.sha256(producer.encode()).hexdigest()[:16]}"
        )
        BatchLog(self.spark, folder, schemas.RECORD_SCHEMA, streamed=True).append(
            records_with_offsets, batch_id
        )

    def read(self, topics: str | Sequence[str] = "*") -> DataFrame:
        """Read all committed batches of the given topics."""
        pattern = f"{self._subfolders(topics)}/*/batch=*"
        return read_batches(self.spark, self.path, pattern, schemas.RECORD_SCHEMA)

    def _take_turn(self, topic: str) -> int:
        """Claim the topic's next sequence number by being the first to create its marker file."""
        folder = f"{self.path}/{topic}/.turns"
        if topic not in self._turns:
            claimed = [
                int(path.rpartition("/")[2])
                for path in files.glob(self.spark, folder, "*")
            ]
            self._turns[topic] = count(max(claimed, default=-1) + 1)
        return next(
            n
            for n in self._turns[topic]
            if files.create_if_absent(self.spark, f"{folder}/{n}")
        )

    def _pattern(self, topics: str | Sequence[str]) -> str:
        return f"{files.escape_glob(self.path)}/{self._subfolders(topics)}"

    @staticmethod
    def _subfolders(topics: str | Sequence[str]) -> str:
        return "{" + ",".join(_normalize_topics(topics)) + "}"


class KafkaTopics:
    """Topics on a Kafka cluster. The session needs Spark's ``spark-sql-kafka`` connector."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def source_options(
        self, topics: str | Sequence[str], start: StartPosition
    ) -> dict[str, str]:
        """Build the Kafka source options for a subscription, with a bounded micro-batch size."""
        _validate_start_position(start)
        names = _normalize_topics(topics)
        max_offsets = self.spark.sparkContext.defaultParallelism * _RECORDS_PER_CORE
        options = {
            "maxOffsetsPerTrigger": str(max_offsets),
            **self.options,
            "includeHeaders": "true",
        }
        if any(name.endswith("*") for name in names):
            options["subscribePattern"] = "|".join(
                re.escape(n).replace(r"\*", ".*") for n in names
            )
        else:
            options["subscribe"] = ",".join(names)
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(round(start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start
        return options

    def subscribe(
        self,
        topics: str | Sequence[str],
        checkpoint: str,
        start: StartPosition = "earliest",
    ) -> DataFrame:
        """See :meth:`TopicSource.subscribe`. The connector checkpoints its own starting offsets."""
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(topics, start)
        )
        return from_kafka(reader.load())

    def publish(
        self, records: DataFrame, topic: str, producer: str, batch_id: int = 0
    ) -> None:
        """See :meth:`TopicSink.publish`."""
        to_kafka(records).write.format("kafka").options(
            **self.options, topic=topic
        ).save()


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records, keeping the last value of duplicate header keys.

    The timestamp comes from the header set by :func:`to_kafka`, falling back to the broker's.
    """
    keys = reverse("headers.key")
    values = reverse("headers.value")
    distinct_keys = array_distinct(keys)
    last_values = transform(
        distinct_keys,
        lambda key: element_at(values, array_position(keys, key).cast("int")),
    )
    headers = map_from_arrays(distinct_keys, last_values.cast("array<string>"))
    header_ts = timestamp_micros(headers[_TIME_HEADER].try_cast("long"))
    return messages.select(
        "topic",
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("msg_offset"),
        coalesce(header_ts, "timestamp").alias("ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        map_filter(headers, lambda key, _: key != _TIME_HEADER).alias("headers"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the columns that the Kafka sink expects."""
    time_header = create_map(lit(_TIME_HEADER), unix_micros("ts").cast("string"))
    entries = concat(
        coalesce(map_entries("headers"), array()), map_entries(time_header)
    )
    headers = entries.cast("array<struct<key: string, value: binary>>")
    return records.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        headers.alias("headers"),
    )
