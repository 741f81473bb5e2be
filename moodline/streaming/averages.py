"""Aggregate tables maintained from the score and mean topics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from moodline import defaults
from moodline.operators.records import TIME_ORDER, parse_valid_scores
from moodline.operators.windows import DEFAULT_WINDOWS, Windows, window_means
from moodline.sources.archive import Archive
from moodline.sources.tables import KeyedTable
from moodline.streaming.runner import RunConfig, deduplicate_stream


def means_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of count, sum and mean per window."""
    schema = """
        window_start timestamp, window_end timestamp, n bigint, total double,
        avg_sentiment double"""
    return KeyedTable(spark, f"{run.folder}/means", schema, key=["window_start"])


def start_window_means(
    records: DataFrame, run: RunConfig, windows: Windows = DEFAULT_WINDOWS
) -> StreamingQuery:
    """Start a query that maintains :func:`means_table` from a stream of score records."""
    table = means_table(records.sparkSession, run)
    return run.for_each_batch(
        window_means(parse_valid_scores(records), windows), table.upsert, "update"
    )


def window_mean_sliding(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = defaults.SCORE_TOPIC,
    window: timedelta = timedelta(seconds=4),
    slide: timedelta = timedelta(seconds=2),
    output: str | None = None,
) -> DataFrame:
    """Compute the mean of the score stream over sliding windows."""
    run = RunConfig.to_end(spark, output)
    records = (
        Archive(spark, data_dir).log("score_messages").subscribe(topic, run.checkpoint)
    )
    start_window_means(records, run, Windows(window, slide)).awaitTermination()
    return means_table(spark, run).read()


def exact_totals_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of deduplicated counts and sums per topic and window."""
    schema = "topic string, window_start timestamp, n bigint, total double"
    aggregates = {"n": F.sum, "total": F.sum}
    return KeyedTable(
        spark, f"{run.folder}/totals", schema, ["topic", "window_start"], aggregates
    )


def start_exact_totals(
    records: DataFrame, run: RunConfig, windows: Windows = DEFAULT_WINDOWS
) -> StreamingQuery:
    """Deduplicate redelivered records and aggregate them into :func:`exact_totals_table`.

    The deduplication state is checkpointed, so it survives restarts.
    """
    table = exact_totals_table(records.sparkSession, run)

    def upsert_totals(batch: DataFrame, batch_id: int) -> None:
        table.upsert(window_means(batch, windows, keys=["topic"]), batch_id)

    return run.for_each_batch(
        deduplicate_stream(parse_valid_scores(records), windows.max_delay),
        upsert_totals,
        "update",
    )


def stream_dedup_redeliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = defaults.WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Compute exact window means from topics with at-least-once delivery."""
    run = RunConfig.to_end(spark, output)
    records = (
        Archive(spark, data_dir).log("score_messages").subscribe("*", run.checkpoint)
    )
    start_exact_totals(records, run, Windows(window)).awaitTermination()
    totals = exact_totals_table(spark, run).read()
    return totals.withColumn("avg_sentiment", col("total") / col("n")).drop("total")


def latest_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table with one row per monitor, compacted every batch so reads need no merge."""
    schema = """
        topic string, last_ts timestamp, last_sentiment double, n bigint,
        running_sentiment double"""
    return KeyedTable(
        spark, f"{run.folder}/latest", schema, key=["topic"], merge_factor=1
    )


def start_latest(records: DataFrame, run: RunConfig) -> StreamingQuery:
    """Start a query that maintains :func:`latest_table`.

    A late point counts towards the running mean but never replaces a newer value.
    """
    latest = (
        parse_valid_scores(records)
        .groupBy("topic")
        .agg(
            F.max("ts").alias("last_ts"),
            max_by("sentiment", struct(*TIME_ORDER)).alias("last_sentiment"),
            count("*").alias("n"),
            avg("sentiment").alias("running_sentiment"),
        )
    )
    return run.for_each_batch(
        latest, latest_table(records.sparkSession, run).upsert, "update"
    )


def stream_latest_average(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute each monitor's latest and running mean, so new viewers get a value immediately."""
    run = RunConfig.to_end(spark, output)
    records = (
        Archive(spark, data_dir).log("average_messages").subscribe("*", run.checkpoint)
    )
    start_latest(records, run).awaitTermination()
    return latest_table(spark, run).read()
