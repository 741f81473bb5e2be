"""Validate and audit topic logs and post arrival times."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodline import defaults
from moodline.functions import codecs
from moodline.operators import audits, records
from moodline.sources.archive import Archive

LOGS = ("text_messages", "score_messages", "average_messages")


def project_value(
    spark: SparkSession, data_dir: str, *, topic: str = defaults.SCORE_TOPIC
) -> DataFrame:
    """Return a topic's records without their keys, which are not needed for averaging."""
    log = Archive(spark, data_dir).log("score_messages")
    return log.read(topic).select("partition_no", "msg_offset", "msg_value")


def decode_text(
    spark: SparkSession, data_dir: str, *, charset: str = defaults.CHARSET
) -> DataFrame:
    """Decode the text log and classify each record as valid, missing or malformed."""
    return records.validate_texts(
        Archive(spark, data_dir).table("text_messages"), charset
    )


def parse_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the score log and parse its decimal strings into numbers."""
    return records.validate_scores(Archive(spark, data_dir).table("score_messages"))


def format_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid score in the published message format, which round-trips exactly."""
    scores = records.parse_valid_scores(
        Archive(spark, data_dir).table("score_messages")
    )
    message = codecs.format_number(col("sentiment")).alias("message")
    return scores.select(*records.RECORD_ID, col("sentiment").alias("score"), message)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost, redelivered and out-of-order records in each partition of the three logs."""
    archive = Archive(spark, data_dir)
    logs = [archive.table(name).withColumn("log_name", lit(name)) for name in LOGS]
    all_records = reduce(DataFrame.unionByName, logs)
    return audits.audit_offsets(all_records, ["log_name", "topic", "partition_no"])


def lateness_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    delays_seconds: Sequence[int] = (2, 10, 60, 600, 3600, 86400),
) -> DataFrame:
    """Count the posts and windows that would be lost under each candidate watermark delay."""
    posts = Archive(spark, data_dir).table("posts").filter("ts is not null")
    return audits.count_late_rows_by_delay(posts, delays_seconds)
