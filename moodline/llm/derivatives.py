"""Derive linked metadata and plain-text conversion records from WARC response records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    octet_length,
    regexp_extract,
    regexp_substr,
    startswith,
    struct,
    to_json,
    upper,
    when,
)

from moodline.llm import warc
from moodline.llm.frames import limit_arrow_batch_size
from moodline.llm.markup import parse_page
from moodline.llm.warc import field

_DATE_FORMAT = "%Y-%m-%dT%H:%M:%SZ"
_DEFAULT_DATE = "1970-01-01T00:00:00Z"


def derive_records(
    records: DataFrame, *, carry: Sequence[str] = (), made_at: datetime | None = None
) -> DataFrame:
    """Build a ``metadata`` and a ``conversion`` record for each response in the ``record`` column.

    Both reference the response in ``WARC-Refers-To`` and inherit its target URI and, unless
    ``made_at`` is given, its date. The metadata is JSON containing all of the response's WARC and
    HTTP headers in order, its declared and computed digests, the page's title and links, and the
    conversion record's id. Returns the ``carry`` columns, ``warc_type``, ``record_id``,
    ``refers_to``, ``target_uri``, ``source_digest`` (of the payload), ``block_digest`` and ``record``.

    Null and non-response records are dropped. A payload that is not readable text produces only a
    metadata record stating the reason; an empty payload produces an empty conversion. A response
    without an id is referenced by one generated from its bytes. Payloads are not truncated. Ids are
    deterministic, so duplicate rows produce identical records. Other columns are ignored, there is
    no shuffle, and empty input returns no rows.
    """
    limit_arrow_batch_size(records)
    record = col("record").cast("binary")
    responses = records.filter(
        warc.head(record).rlike(r"(?im)^WARC-Type:[ \t]*response\s*$")
    )
    pages = _parse_responses(
        responses.select(struct(*carry).alias("carried"), record.alias("record"))
    )

    date = coalesce(field("warc_fields", "WARC-Date"), lit(_DEFAULT_DATE))
    date = lit(made_at.astimezone(UTC).strftime(_DATE_FORMAT)) if made_at else date

    def build_record_struct(warc_type: str, content_type: str, block: Column) -> Column:
        return struct(
            lit(warc_type).alias("warc_type"),
            lit(content_type).alias("content_type"),
            _derived_id(warc_type).alias("record_id"),
            block.cast("binary").alias("block"),
        )

    record_structs = array(
        build_record_struct(
            "metadata", "application/json", to_json(_build_metadata_envelope())
        ),
        build_record_struct(
            "conversion", "text/plain; charset=utf-8", col("page.text")
        ),
    )
    derived = pages.select(
        "carried",
        "refers_to",
        "source_digest",
        field("warc_fields", "WARC-Target-URI").alias("target_uri"),
        date.alias("date"),
        inline(F.filter(record_structs, lambda x: x["block"].isNotNull())),
    ).withColumn("block_digest", warc.digest(col("block")))

    header_columns = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
    }
    fields = {name: col(column) for name, column in header_columns.items()}
    serialized = warc.build_record(fields, col("block"))
    output_columns = [
        "warc_type",
        "record_id",
        "refers_to",
        "target_uri",
        "source_digest",
        "block_digest",
    ]
    return derived.select("carried.*", *output_columns, serialized.alias("record"))


def derive_files(spark: SparkSession, source: str, target: str) -> None:
    """Convert the WARC files at ``source`` into a new directory partitioned by record type."""
    warc.write_warc(
        derive_records(warc.read_warc(spark, source)), target, by="warc_type"
    )


def _parse_responses(responses: DataFrame) -> DataFrame:
    record, block = col("record"), col("block")
    warc_head = col("warc_head")
    http_head = col("http_head")
    length = field("warc_fields", "Content-Length").try_cast("int")
    is_http = startswith(block, lit(b"HTTP/"))
    content_type = when(
        http_head.isNull(), field("warc_fields", "Content-Type")
    ).otherwise(field("http_fields", "Content-Type"))
    encodings = [
        field("http_fields", name) for name in ("Content-Encoding", "Transfer-Encoding")
    ]
    response_id = coalesce(
        field("warc_fields", "WARC-Record-ID"), warc.record_id(record)
    )
    return (
        responses.withColumn("warc_head", warc.head(record))
        .withColumn("warc_fields", warc.parse_header_fields(warc_head))
        .withColumns(
            {
                "block": warc.extract_body(record, warc_head, length),
                "refers_to": response_id,
            }
        )
        .withColumn("http_head", when(is_http, warc.head(block)))
        .withColumn("http_fields", warc.parse_header_fields(http_head))
        .withColumn("payload", coalesce(warc.extract_body(block, http_head), block))
        .select(
            "carried",
            "refers_to",
            "warc_fields",
            "http_fields",
            regexp_extract(http_head, r"^\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("status"),
            warc.digest(block).alias("source_block_digest"),
            warc.digest(col("payload")).alias("source_digest"),
            octet_length("payload").alias("payload_length"),
            parse_page(col("payload"), content_type, concat_ws(",", *encodings)).alias(
                "page"
            ),
        )
    )


def _derived_id(warc_type: str) -> Column:
    return warc.record_id(
        concat_ws(" ", lit(warc_type), "refers_to", "source_block_digest")
    )


def _build_metadata_envelope() -> Column:
    def verify_digest(header_name: str, computed_column: str) -> Column:
        declared = field("warc_fields", header_name)
        # Only base32 SHA-1 digests are verified; others pass through with a null ``verified``.
        declared_sha1 = upper(regexp_substr(declared, lit("(?i)^sha1:[A-Z2-7]{32}$")))
        return struct(
            declared.alias("declared"),
            col(computed_column).alias("computed"),
            (declared_sha1 == upper(computed_column)).alias("verified"),
        )

    return struct(
        "refers_to",
        when(col("page.text").isNotNull(), _derived_id("conversion")).alias(
            "conversion"
        ),
        col("warc_fields").alias("warc_headers"),
        verify_digest("WARC-Block-Digest", "source_block_digest").alias("block_digest"),
        verify_digest("WARC-Payload-Digest", "source_digest").alias("payload_digest"),
        col("status").alias("http_status"),
        col("http_fields").alias("http_headers"),
        "payload_length",
        "page.title",
        "page.links",
        "page.problem",
    )
