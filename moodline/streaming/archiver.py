"""A table of scored posts, maintained from the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from moodline.operators import feed
from moodline.operators.matching import is_in_language
from moodline.operators.scoring import Scorer
from moodline.sources.archive import Archive
from moodline.sources.tables import KeyedTable
from moodline.streaming.runner import RunConfig


def _status_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of statuses, keyed by post.

    A delete takes precedence and is kept as a tombstone, so duplicates cannot restore the post.
    """
    schema = """
        post_id bigint, line_id bigint, ts timestamp, lang string, followers bigint,
        sentiment double, received_at timestamp, deleted boolean"""
    newest_by = ["deleted", "received_at", "line_id"]
    return KeyedTable(
        spark, f"{run.folder}/statuses", schema, ["post_id"], newest_by=newest_by
    )


def read_statuses(spark: SparkSession, run: RunConfig) -> DataFrame:
    """Return the latest status of every post that has not been deleted."""
    statuses = _status_table(spark, run).read()
    return statuses.filter(~col("deleted")).drop("received_at", "deleted")


def start_archiver(lines: DataFrame, scorer: Scorer, run: RunConfig) -> StreamingQuery:
    """Upsert statuses by ``post_id`` and apply delete notices, regardless of arrival order."""
    is_deleted = col("deleted")
    status_id = when(col("kind") == "status", col("post_id"))
    id_by_delete_flag = create_map(lit(False), status_id, lit(True), "deleted_id")
    content_cols = [
        when(~is_deleted, col(c)).alias(c) for c in ("ts", "lang", "followers", "text")
    ]
    changes = (
        feed.parse_lines(lines)
        .select("*", explode(id_by_delete_flag).alias("deleted", "affected_id"))
        .filter(col("affected_id").isNotNull())
        .select(
            col("affected_id").alias("post_id"),
            "line_id",
            "received_at",
            is_deleted,
            *content_cols,
        )
    )
    table = _status_table(lines.sparkSession, run)

    def upsert_statuses(batch: DataFrame, batch_id: int) -> None:
        table.merge(scorer.score(batch, only=is_in_language()), batch_id)

    return run.for_each_batch(changes, upsert_statuses)


def archive_statuses(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the table of scored posts from the raw feed, and return it."""
    archive = Archive(spark, data_dir)
    run = RunConfig.to_end(spark, output)
    start_archiver(
        archive.stream("status_lines"), archive.scorer(), run
    ).awaitTermination()
    return read_statuses(spark, run)
