"""Helpers for Hadoop file system access and parallel Parquet reads."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Spark's minimum file split size, unless the file itself is smaller.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Minimum amount of compressed text that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 256 * 1024

# About one minute of scoring, which bounds the work reprocessed after a restart.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted paths matching ``pattern`` under ``folder``, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if the path does not exist, and return whether it was created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory. The operation is atomic except on object stores."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def bytes_per_split(spark: SparkSession, path: str, n_shares: int) -> int:
    """Return the total bytes at ``path`` divided by ``n_shares``, plus about half an average file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength() // n_shares + summary.getLength() // (
        2 * summary.getFileCount() + 1
    )


def _list_files(spark: SparkSession, path: str) -> Iterator:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        yield statuses.next()


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition a Parquet table to use idle cores before expensive per-row processing.

    Each row group is read by a single task. A table with enough row groups to use most cores,
    which includes any large table, is returned unchanged.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    listed_files = list(islice(_list_files(spark, path), n_cores))
    parquet_files = [
        file for file in listed_files if file.getPath().getName().endswith(".parquet")
    ]
    if len(listed_files) == n_cores or not parquet_files:
        return df
    sizes = [file.getLen() for file in parquet_files]
    footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(),
        parquet_files[sizes.index(max(sizes))].getPath(),
    )
    n_row_groups = footer.getBlocks().size()
    n_scan_tasks = sum(
        min(n_row_groups, math.ceil(size / _MIN_SPLIT_BYTES)) for size in sizes
    )
    target_partitions = min(n_cores, sum(sizes) // _MIN_TASK_BYTES)
    if target_partitions <= 1.5 * n_scan_tasks:
        return df
    # Use all cores for streams, as later micro-batches may be much larger than the current input.
    return df.repartition(n_cores if df.isStreaming else target_partitions)


def watch_pattern(path: str) -> str:
    """Build a glob that lets a file stream watch a directory, a file or a path not yet created."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (
        escape_glob(parent)
        + separator
        + "{"
        + escape_glob(name).replace(",", r"\,")
        + "}"
    )


def stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader that processes backlogs in size-limited micro-batches.

    ``batch_bytes`` can only lower the default limit. Each batch contains at least one file.
    """
    max_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.option("maxBytesPerTrigger", min(max_bytes, batch_bytes or max_bytes))


def stream_parquet(
    spark: SparkSession, pattern: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from the paths matching ``pattern``."""
    return stream_reader(spark, batch_bytes).schema(schema).parquet(pattern)
