"""Process a backlog in micro-batches, and stop and resume a job partway through."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from moodline import defaults
from moodline.session import work_folder
from moodline.sources import files, schemas
from moodline.sources.archive import Archive
from moodline.sources.tables import BatchLog, RowFilter
from moodline.sources.topics import in_topics
from moodline.streaming.averages import means_table, start_window_means
from moodline.streaming.monitor import start_monitor, timeline_table
from moodline.streaming.runner import RunConfig, drain_and_stop

# The first batch starts immediately; this trigger interval is so long that a second never runs.
_SINGLE_BATCH_INTERVAL = timedelta(days=365_000)
_POLL_SECONDS = 0.05


def read_backlog(
    archive: Archive,
    name: str,
    run: RunConfig,
    n_batches: int,
    row_filter: RowFilter = lambda df: df,
) -> DataFrame:
    """Stream a table in at least ``n_batches`` micro-batches, applying ``row_filter``.

    Batches respect the default byte limit and are smaller only for a small table. They consist of
    whole files, so if there are too few, the filtered rows are repartitioned into more files.
    """
    spark, table = archive.spark, archive.table(name)

    def read_rate_limited(path: str, schema: str) -> DataFrame:
        bytes_per_batch = files.bytes_per_split(spark, path, n_batches)
        return files.stream_parquet(
            spark, files.watch_pattern(path), schema, bytes_per_batch
        )

    file_path = col("_metadata.file_path")
    filtered = row_filter(table.withColumn("file", file_path))
    staging_log = BatchLog(
        spark, f"{run.folder}/parts", filtered.schema.toDDL(), streamed=True
    )
    if run.last_batch(spark) < 0 and len(table.inputFiles()) < n_batches:
        staging_log.append(
            filtered.repartition(max(n_batches, spark.sparkContext.defaultParallelism)),
            0,
        )

    source_stream = read_rate_limited(archive.path(name), schemas.TABLE_SCHEMAS[name])
    if not staging_log.has(0):
        return row_filter(source_stream)
    # Fewer than n_batches source files were staged. Files that land later are read directly.
    staged_files = [
        row.file for row in staging_log.read().select("file").distinct().collect()
    ]
    staged_stream = read_rate_limited(staging_log.path, staging_log.schema).drop("file")
    return row_filter(source_stream.filter(~file_path.isin(staged_files))).union(
        staged_stream
    )


def read_score_backlog(archive: Archive, run: RunConfig, n_batches: int) -> DataFrame:
    """Stream the score topic using :func:`read_backlog`."""

    def filter_score_records(records: DataFrame) -> DataFrame:
        return records.filter(in_topics(defaults.SCORE_TOPIC)).drop(
            "msg_key", "headers"
        )

    return read_backlog(archive, "score_messages", run, n_batches, filter_score_records)


def run_one_batch(
    start_query: Callable[[RunConfig], StreamingQuery], run: RunConfig
) -> None:
    """Start a job and stop it after it commits one batch, even if input remains."""
    query = start_query(replace(run, interval=_SINGLE_BATCH_INTERVAL))
    try:
        while query.lastProgress is None and not query.awaitTermination(_POLL_SECONDS):
            continue
    finally:
        query.stop()


def stream_microbatch(
    spark: SparkSession, data_dir: str, *, n_batches: int = 3, output: str | None = None
) -> DataFrame:
    """Average a score backlog at the default trigger interval, updating the windows each batch."""
    run = RunConfig(output or work_folder(spark, "stream"))
    drain_and_stop(
        start_window_means(
            read_score_backlog(Archive(spark, data_dir), run, n_batches), run
        )
    )
    return means_table(spark, run).read()


def resume_rolling_average(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stop the averaging stream after one batch, resume it and return its table.

    The second query restores the list of processed files and the open windows from the checkpoint.
    """
    run = RunConfig.to_end(spark, output)
    start_query = partial(
        start_window_means,
        read_score_backlog(Archive(spark, data_dir), run, n_batches=2),
    )
    run_one_batch(start_query, run)
    start_query(run).awaitTermination()
    return means_table(spark, run).read()


def stream_checkpoint(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stop the monitor after one batch, resume it from the checkpoint and return its timeline."""
    archive = Archive(spark, data_dir)
    run = RunConfig.to_end(spark, output)
    lines = read_backlog(archive, "status_lines", run, n_batches=2)
    start_query = partial(start_monitor, lines, archive.scorer())
    run_one_batch(start_query, run)
    start_query(run).awaitTermination()
    return timeline_table(spark, run).read()
