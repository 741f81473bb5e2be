"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = """
    _bucket _cell _n_salts _salt _spans _text_key _n_words _rejected_by a.b block carried component
    count doc fingerprint group kept key n_words position queue rank row_key row_no shard size spans
    value word""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate a text of random words, some of which occur frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with IDs from 0, assigned round-robin to three sources."""
    rows = [
        (n, text, "en", f"s{n % 3}", len(text or "")) for n, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def edge_case_rows() -> list[tuple]:
    """Return edge-case document rows.

    Covers nulls in every column, empty and long texts, duplicate texts and rows, and extreme IDs.
    """
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "One",
        "two WORDS",
        "É é İ ß 𝔘𝔫𝔦 😀 x y \u0085 z\x1cw\x00v",
        "a  b   c \n d\n \ne 　 f's  <|endoftext|> g\n <|endoftext|>  ",
        "line one\nline one\n\n \nline one\r\n \nend",
        "mail ann@mail.example.org or +1 (555) 010-9999 " + generate_text(1, 70),
        generate_text(2, 80),
        generate_text(2, 80),
        generate_text(3, 40_000),
        "x" * 70_000,
        "go on and " * 900,
    ]
    rows = [
        (n, text, "en", f"s{n % 2}", len(text or "")) for n, text in enumerate(texts)
    ]
    duplicate_row = (100, generate_text(4, 90), None, None, None)
    null_id_rows = [(None, generate_text(seed, 60), "en", "é", 1) for seed in (5, 6)]
    extreme_id_rows = [
        (key, generate_text(key, 75), "en", "", 1) for key in (-(2**63), 2**63 - 1)
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *null_id_rows,
        *extreme_id_rows,
        (None,) * 5,
    ]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus a map column."""
    clashing_df = docs.withColumns({name: lit("theirs") for name in CLASHING_COLUMNS})
    return clashing_df.withColumn("tags", create_map(lit("k"), lit(1)))
