"""Deserialize topic record values and serialize records for publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    length,
    lit,
    map_from_arrays,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from moodline import defaults
from moodline.functions import codecs

RECORD_ID = ("topic", "partition_no", "msg_offset")

# Sort order for charting a topic's records.
TIME_ORDER = ("ts", "partition_no", "msg_offset")


def texts(records: DataFrame, charset: str = defaults.CHARSET) -> DataFrame:
    """Return the ID, ts and decoded ``text`` of records whose value is well-formed text."""
    text = codecs.decode(col("msg_value"), charset).alias("text")
    return records.select(*RECORD_ID, "ts", text).filter(col("text").isNotNull())


def parse_valid_scores(records: DataFrame) -> DataFrame:
    """Return the ID, ts and ``sentiment`` of records whose value is a finite decimal number."""
    value = col("msg_value")
    return records.filter(codecs.is_number(value)).select(
        *RECORD_ID, "ts", codecs.as_number(value).alias("sentiment")
    )


def validate_texts(records: DataFrame, charset: str = defaults.CHARSET) -> DataFrame:
    """Decode each record's text and label the outcome as ok, missing or ill_formed."""
    value = col("msg_value")
    outcome = when(value.isNull(), "missing").when(col("text").isNull(), "ill_formed")
    return records.withColumn("text", codecs.decode(value, charset)).select(
        *RECORD_ID,
        outcome.otherwise("ok").alias("outcome"),
        "text",
        length("text").alias("n_chars"),
        length(value).alias("n_bytes"),
    )


def validate_scores(records: DataFrame) -> DataFrame:
    """Parse each record's score and label the outcome as ok, missing, malformed or out_of_range."""
    value, score = col("msg_value"), col("score")
    outcome = (
        when(value.isNull(), "missing")
        .when(score.isNull(), "malformed")
        .when(score.between(0, 1), "ok")
        .otherwise("out_of_range")
    )
    parsed_df = records.withColumn("score", codecs.parse_number(value))
    return parsed_df.select(*RECORD_ID, "score", outcome.alias("outcome"))


def to_records(
    df: DataFrame,
    value: Column,
    time_col: str,
    headers: dict[str, Column],
    key: Column | None = None,
    charset: str = defaults.CHARSET,
) -> DataFrame:
    """Serialize rows as records with a text value and an optional key.

    The value is the plain text or number that subscribers expect; metadata goes in headers.
    """
    header_values = array(*[column.cast("string") for column in headers.values()])
    return df.select(
        col(time_col).alias("ts"),
        codecs.encode(lit(key).cast("string"), charset).alias("msg_key"),
        codecs.encode(value, charset).alias("msg_value"),
        map_from_arrays(lit(list(headers)), header_values).alias("headers"),
    )


def get_int_header(name: str) -> Column:
    """Return the named header cast to long."""
    return col("headers")[name].cast("long")


def to_mean_records(means: DataFrame, key: Column) -> DataFrame:
    """Serialize each window mean as a record, using the window end as its timestamp."""
    headers = {
        "window_start": unix_micros("window_start"),
        "window_end": unix_micros("window_end"),
        "n": col("n"),
    }
    value = codecs.format_number(col("avg_sentiment"))
    return to_records(means, value, "window_end", headers, key)


def read_means(records: DataFrame) -> DataFrame:
    """Deserialize records written by :func:`to_mean_records`, keeping topic, key and offset."""
    return records.select(
        timestamp_micros(get_int_header("window_start")).alias("window_start"),
        timestamp_micros(get_int_header("window_end")).alias("window_end"),
        "topic",
        col("msg_key").cast("string").alias("msg_key"),
        "msg_offset",
        get_int_header("n").alias("n"),
        codecs.as_number(col("msg_value")).alias("avg_sentiment"),
    )


def read_latest_means(records: DataFrame) -> DataFrame:
    """Deduplicate :func:`read_means` by window, topic and key, keeping the highest offset."""
    latest_values = [
        max_by(name, "msg_offset").alias(name) for name in ("n", "avg_sentiment")
    ]
    return (
        read_means(records)
        .groupBy("window_start", "window_end", "topic", "msg_key")
        .agg(*latest_values)
    )
