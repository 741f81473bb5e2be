"""Streaming source for the landing directory, where a collector writes the raw feed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from moodline.sources import files, schemas

FORMATS = ("jsonl", "parquet")


def stream_feed(
    spark: SparkSession,
    path: str,
    file_format: str = "jsonl",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream landed files as rows of :data:`moodline.sources.schemas.FEED_LINE_SCHEMA`.

    Parquet files already have this schema. For plain or compressed JSON Lines, ``received_at`` is
    the file modification time and ``line_id`` is a 64-bit hash of the file path and line position.
    """
    pattern = files.watch_pattern(path)
    if file_format == "parquet":
        return files.stream_parquet(
            spark, pattern, schemas.FEED_LINE_SCHEMA, batch_bytes
        )
    if file_format != "jsonl":
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(FORMATS)}."
        )
    lines = files.stream_reader(spark, batch_bytes).text(pattern)
    split_id = xxhash64("_metadata.file_path", "_metadata.file_block_start")
    return lines.select(
        xxhash64(split_id, _row_index_in_split(split_id)).alias("line_id"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("payload"),
    )


def _row_index_in_split(split_id_col: Column) -> Column:
    """Index the rows of each file split in read order. Streaming has no built-in equivalent."""

    def assign_row_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_counts: dict[int, int] = {}
        for split_ids in map(np.asarray, batches):
            row_indices = np.zeros(len(split_ids), np.int64)
            for split_id, n_rows in zip(*np.unique(split_ids, return_counts=True)):
                row_indices[split_ids == split_id] = row_counts.get(
                    split_id, 0
                ) + np.arange(n_rows)
                row_counts[split_id] = row_counts.get(split_id, 0) + n_rows
            yield pa.array(row_indices)

    return arrow_udf(assign_row_indices, "long").asNondeterministic()(split_id_col)
