"""Parse the raw feed's JSON lines into statuses, notices and rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    lit,
    regexp_extract,
    schema_of_variant,
    timestamp_millis,
    try_to_timestamp,
    when,
    xxhash64,
)

from moodline import defaults
from moodline.functions.clock import HOUR, floor_time
from moodline.functions.text import contains_term
from moodline.operators.tuning import with_column_once

# text and lang are variants because a string field would accept numbers and objects as well.
_TEXT_FIELDS = "id bigint, text variant, lang variant"
STATUS_SCHEMA = f"""
    {_TEXT_FIELDS}, timestamp_ms string, in_reply_to_status_id bigint,
    user struct<id: bigint, followers_count: bigint>, retweeted_status struct<id: bigint>,
    delete struct<status: struct<id: bigint>>, limit struct<track: bigint>"""

POST_COLUMNS = "line_id received_at post_id ts lang text author_id followers reply_to repost_of".split()

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_SENTINEL_FIELD = "seal string"

# The years 1 to 9999 in milliseconds since the Unix epoch.
_TIME_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def _with_parsed_json(lines: DataFrame, schema: str = STATUS_SCHEMA) -> DataFrame:
    """Add the parsed ``_line``, which is null unless the payload is one well-formed JSON object.

    Spark's parser ignores content after the first value, so the payload is wrapped in an array
    with its own hash as a trailing sentinel. The sentinel parses as the second element only if
    the payload is a single valid object. The parser also tolerates errors in declared fields, so
    such lines are reparsed without those fields to distinguish type mismatches from syntax errors.
    """
    sentinel = xxhash64("payload").cast("string")
    parsed = col("_parsed")
    wrapped = concat(
        lit('{"parts":['), "payload", lit(',{"seal":"'), sentinel, lit('"}]}')
    )

    def parse(fields: str) -> Column:
        return from_json(
            wrapped, f"parts array<struct<{fields}>>, fault string", _STRICT_JSON
        )

    parsed_sentinels = when(parsed.fault.isNull(), parsed.parts.seal).otherwise(
        parse(_SENTINEL_FIELD).parts.seal
    )
    line = when(get(parsed_sentinels, 1) == sentinel, get(parsed.parts, 0))
    lines = with_column_once(lines, "_parsed", parse(f"{schema}, {_SENTINEL_FIELD}"))
    return with_column_once(lines, "_line", line)


def _variant_to_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_epoch_millis(epoch_ms: Column) -> Column:
    millis = epoch_ms.try_cast("long")
    return timestamp_millis(when(millis.between(*_TIME_RANGE_MS), millis))


def _parse_created_at(created_at: Column) -> Column:
    """A time such as "Tue Feb 27 19:25:02 +0000 2024"."""
    pattern = r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (\w{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})\z"
    without_weekday = regexp_extract(created_at, pattern, 1)
    return try_to_timestamp(without_weekday, lit("MMM dd HH:mm:ss Z yyyy"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind``, the post fields, and the ``deleted_id`` of a delete notice.

    ``kind`` is the first match among blank, broken (not a JSON object), status (integer id and
    string text), delete, limit and other. Missing or unparseable fields are null.
    """
    payload, line = col("payload"), col("_line")
    kind = (
        when(payload.isNull() | payload.rlike(r"\A\s*\z"), "blank")
        .when(line.isNull(), "broken")
        .when(line.id.isNotNull() & _variant_to_string(line.text).isNotNull(), "status")
        .when(line.delete.isNotNull(), "delete")
        .when(line.limit.isNotNull(), "limit")
        .otherwise("other")
    )
    return _with_parsed_json(lines).select(
        *lines.columns,
        kind.alias("kind"),
        line.id.alias("post_id"),
        _parse_epoch_millis(line.timestamp_ms).alias("ts"),
        _variant_to_string(line.lang).alias("lang"),
        _variant_to_string(line.text).alias("text"),
        line.user.id.alias("author_id"),
        line.user.followers_count.alias("followers"),
        line.in_reply_to_status_id.alias("reply_to"),
        line.retweeted_status.id.alias("repost_of"),
        line.delete.status.id.alias("deleted_id"),
    )


def parse_statuses(lines: DataFrame) -> DataFrame:
    """Return one typed post per status line, dropping notices and invalid lines."""
    return parse_lines(lines).filter(col("kind") == "status").select(POST_COLUMNS)


def parse_status_texts(lines: DataFrame, dated: bool = False) -> DataFrame:
    """Return status lines with only ``lang`` and ``text`` added, avoiding a full parse.

    If ``dated`` is set, also add ``ts`` from timestamp_ms, falling back to created_at.
    """
    line = col("_line")
    fields = {
        "lang": _variant_to_string(line.lang),
        "text": _variant_to_string(line.text),
    }
    schema = (
        f"{_TEXT_FIELDS}, timestamp_ms string, created_at string"
        if dated
        else _TEXT_FIELDS
    )
    if dated:
        fields["ts"] = coalesce(
            _parse_epoch_millis(line.timestamp_ms), _parse_created_at(line.created_at)
        )
    parsed = (
        _with_parsed_json(lines, schema).filter(line.id.isNotNull()).withColumns(fields)
    )
    return parsed.filter(col("text").isNotNull()).select(*lines.columns, *fields)


def hourly_health(
    lines: DataFrame, term: str = defaults.TERM, language: str = defaults.LANGUAGE
) -> DataFrame:
    """Count the lines of each kind and the statuses passing each filter, per arrival hour."""
    kind = col("kind")
    matches_language = (kind == "status") & (col("lang") == language)
    return (
        parse_lines(lines)
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_lines"),
            count_if(kind == "blank").alias("n_blank"),
            count_if(kind == "broken").alias("n_broken"),
            count_if(kind == "status").alias("n_statuses"),
            count_if(kind == "delete").alias("n_deletes"),
            count_if(kind == "limit").alias("n_limits"),
            count_if(kind == "other").alias("n_other"),
            count_if(matches_language).alias("n_english"),
            count_if(matches_language & contains_term("text", lit(term))).alias(
                "n_tracked"
            ),
        )
    )
