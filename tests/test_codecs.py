"""Tests for encoding and decoding text and numeric record values. Corrupt bytes are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from moodline.functions import codecs
from moodline.plans.logs import format_score
from tests.support import assert_rows_equal

VALID_NUMBERS = {
    b"0.5": 0.5,
    b".5": 0.5,
    b"5.": 5.0,
    b"+1": 1.0,
    b"-2": -2.0,
    b"5e-05": 0.00005,
    b"5.0E-4": 0.0005,
    b"1e-999": 0.0,
    b" \t0.25\r\n\x0b\x0c": 0.25,
}

INVALID_NUMBERS = [
    *[
        None,
        b"",
        b" ",
        b".",
        b"-",
        b"e5",
        b"1e",
        b"abc",
        b"NaN",
        b"Infinity",
        b"-inf",
        b"1e999",
    ],
    *[
        b"0,75",
        b"0.5 0.6",
        b"1.2.3",
        b"1d",
        b"1f",
        b"0x1p3",
        b"1_0",
        b"\x000.5",
        b"\xff0.5",
    ],
    *["\N{NBSP}0.5".encode(), "٥".encode(), "\N{BOM}0.5".encode()],
]


def values(spark, raw_values):
    return spark.createDataFrame([(value,) for value in raw_values], "value binary")


def test_parse_number_accepts_only_finite_decimals(spark):
    parsed_df = values(spark, [*VALID_NUMBERS, *INVALID_NUMBERS]).select(
        "*", codecs.parse_number(col("value"))
    )
    assert_rows_equal(
        parsed_df,
        [*VALID_NUMBERS.items(), *[(value, None) for value in INVALID_NUMBERS]],
    )


def test_formatted_scores_round_trip_exactly(spark, sample):
    rows = format_score(spark, sample).collect()
    assert rows and all(float(row.message) == row.score for row in rows)


@pytest.mark.parametrize(
    "charset", ["utf-8", "us-ascii", "iso-8859-1", "utf-16be", "utf-16le"]
)
def test_decode_matches_python_on_arbitrary_bytes(spark, charset):
    rng = random.Random(1)
    alphabet = b"\x00a\x80\xa0\xbd\xbf\xc0\xc3\xd8\xdc\xed\xef\xf0\xf4\x90"
    raw_values = [bytes(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3000)]
    raw_values += ["\N{REPLACEMENT CHARACTER}".encode(), "\N{BOM}a".encode()]
    raw_values += ["😀".encode(charset, "replace")]

    def decode_or_none(value):
        try:
            return value.decode(charset)
        except UnicodeDecodeError:
            return None

    result_df = values(spark, raw_values).select(
        "*", codecs.decode(col("value"), charset)
    )
    assert_rows_equal(
        result_df, [(value, decode_or_none(value)) for value in raw_values]
    )


@pytest.mark.parametrize("charset", ["UTF-8", "utf-16", "utf-16le"])
def test_long_text_round_trips(spark, charset):
    text = "café 😀 " * 20_000
    df = spark.createDataFrame([(text,)], "text string")
    assert (
        df.select(codecs.decode(codecs.encode(df.text, charset), charset)).first()[0]
        == text
    )


def test_decode_rejects_unknown_charset(spark):
    with pytest.raises(ValueError, match="charset"):
        codecs.decode(col("value"), "ebcdic")
