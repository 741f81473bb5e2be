"""Build, parse, read and write WARC records (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    instr,
    least,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sha1,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from moodline.llm.spans import let

VERSION = "WARC/1.1"
LINE_END = "\r\n"
BLANK_LINE = 2 * LINE_END

# Base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\b", re.IGNORECASE | re.MULTILINE
)
_RECORDS_PER_BATCH = 128


def digest(data: Column) -> Column:
    """Return a WARC labelled digest: ``sha1:`` followed by 32 Base32 characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        digits = concat(*(lpad(group, 8, "0") for group in groups))
        return translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)

    return concat(lit("sha1:"), let(sha1(data), hex_to_base32))


def record_id(name: Column) -> Column:
    """Return a version 5 UUID in the URL namespace, so record ids are stable across reruns."""
    name_hash = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))

    def format_uuid(hex_digest: Column) -> Column:
        variant = translate(
            substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
        )
        groups = (1, 8), (9, 4), (14, 3), (18, 3), (21, 12)
        a, b, c, d, e = (
            substring(hex_digest, start, length) for start, length in groups
        )
        return format_string("<urn:uuid:%s-%s-5%s-%s%s-%s>", a, b, c, variant, d, e)

    return let(name_hash, format_uuid)


def build_record(fields: Mapping[str, Column], block: Column) -> Column:
    """The bytes of a record. Null fields are left out, and ``Content-Length`` is added."""
    fields = {**fields, "Content-Length": octet_length(block).cast("string")}
    lines = [
        concat(lit(f"{name}: "), regexp_replace(value, r"[\r\n]+", " "))
        for name, value in fields.items()
    ]
    separator = lit(BLANK_LINE.encode())
    return concat(
        concat_ws(LINE_END, lit(VERSION), *lines).cast("binary"),
        separator,
        block,
        separator,
    )


def head(message: Column) -> Column:
    """Return the header of a WARC record or HTTP message as a string, up to the first blank line."""
    text = message.cast("string")
    return substring_index(substring_index(text, "\n\r\n", 1), "\n\n", 1)


def extract_body(
    message: Column, header: Column, length: Column | None = None
) -> Column:
    """Return up to ``length`` bytes following the header (see :func:`head`) and the blank line."""
    blank_line_pos = octet_length(header) + 2
    start = blank_line_pos + when(
        substring(message, blank_line_pos, 1) == b"\r", 2
    ).otherwise(1)
    message_length = octet_length(message)
    return substring(
        message,
        start,
        message_length if length is None else least(length, message_length),
    )


def parse_header_fields(header: Column) -> Column:
    """Parse header lines after the first into ordered (name, value) pairs, joining folded lines."""
    lines = split(regexp_replace(make_valid_utf8(header), r"\r?\n[ \t]+", " "), "\n")

    def parse_line(line: Column) -> Column:
        value = substr(line, instr(line, ":") + 1)
        name = substring_index(line, ":", 1)
        return struct(
            trim(name).alias("name"), btrim(value, lit(" \t\r")).alias("value")
        )

    return transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_line
    )


def field(fields: Column | str, name: str) -> Column:
    """Return the first value for ``name`` (case-insensitive) in :func:`parse_header_fields` output."""
    return get(F.filter(fields, lambda pair: lower(pair["name"]) == name.lower()), 0)[
        "value"
    ]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into (path, record) rows. Each file must be under 2 GB.

    Each task reads one file at a time. A corrupt file yields its records up to the error, then a
    null record.
    """

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                records = _iter_records(content.as_buffer())
                while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                    columns = [
                        pa.repeat(file_path, len(chunk)),
                        pa.array(chunk, pa.binary()),
                    ]
                    yield pa.record_batch(columns, ["path", "record"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, "path string, record binary")


def _iter_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream: BinaryIO = io.BufferedReader(pa.BufferReader(content))
    if content[:2].to_pybytes() == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for first_line in filter(bytes.strip, stream):
            lines = [first_line]
            while lines[-1].strip():
                lines.append(stream.readline())
            header = b"".join(lines)
            length_match = (
                _CONTENT_LENGTH.search(header) if header.startswith(b"WARC/") else None
            )
            if not length_match or len(
                block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                raise EOFError
            yield header + block + BLANK_LINE.encode()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def write_warc(records: DataFrame, path: str, by: str | None = None) -> None:
    """Write each partition's ``record`` column as one gzipped file in the new directory ``path``.

    If ``by`` is set, the output is partitioned by that column.
    """
    content = substring("record", 1, octet_length("record") - len(BLANK_LINE))
    partition_cols = [by] if by else []
    df = records.filter(col("record").isNotNull()).select(
        content.cast("string"), *partition_cols
    )
    df.write.partitionBy(*partition_cols).text(
        path, compression="gzip", lineSep=BLANK_LINE
    )
