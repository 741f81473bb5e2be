"""Conversions between record values (bytes), text and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_validate_utf8, when

from moodline import defaults

_DECIMAL = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

_BIG_ENDIAN_UNITS = "(?:[^D]...|D[0-7]..|D[89AB]..D[C-F]..)*+"
_LITTLE_ENDIAN_UNITS = "(?:..[^D].|..D[0-7]|..D[89AB]..D[C-F])*+"

# Regexes matching valid hex-encoded byte sequences for each charset other than UTF-8.
_VALID_HEX_PATTERNS = {
    "us-ascii": "(?:[0-7].)*+",
    "iso-8859-1": ".*",
    "utf-16be": _BIG_ENDIAN_UNITS,
    "utf-16le": _LITTLE_ENDIAN_UNITS,
    "utf-16": f"FFFE{_LITTLE_ENDIAN_UNITS}|(?!FFFE){_BIG_ENDIAN_UNITS}",
}

CHARSETS = ("utf-8", *_VALID_HEX_PATTERNS)


def _validate_charset(charset: str) -> str:
    if charset.lower() not in CHARSETS:
        raise ValueError(
            f"Unknown charset {charset!r}; choose one of {', '.join(CHARSETS)}."
        )
    return charset.lower()


def encode(text: Column, charset: str = defaults.CHARSET) -> Column:
    """Encode text as bytes. The job fails if the charset cannot represent a character."""
    return F.encode(text, _validate_charset(charset))


def decode(value: Column, charset: str = defaults.CHARSET) -> Column:
    """Decode bytes without trimming or replacing characters; return null if malformed."""
    charset = _validate_charset(charset)
    if charset == "utf-8":
        return try_validate_utf8(value.cast("string"))
    is_valid = F.hex(value).rlike(rf"\A(?:{_VALID_HEX_PATTERNS[charset]})\z")
    return F.decode(when(is_valid, value), charset)


def is_number(value: Column) -> Column:
    """Check whether a value is a finite decimal number, ignoring surrounding ASCII whitespace."""
    text = value.cast("string")
    return text.rlike(_DECIMAL) & (F.abs(as_number(value)) < float("inf"))


def as_number(value: Column) -> Column:
    """Cast a value already validated by :func:`is_number` to double."""
    return value.cast("string").try_cast("double")


def parse_number(value: Column) -> Column:
    """Parse a value as a finite decimal number; return null if invalid."""
    return when(is_number(value), as_number(value))


def format_number(number: Column) -> Column:
    """Format a number as a decimal string that round-trips exactly."""
    return number.cast("string")
