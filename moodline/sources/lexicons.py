"""Lexicon file readers and a small built-in starter lexicon."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lower, split, trim

from moodline.operators.scoring import Scorer, create_word_table
from moodline.sources import schemas
from moodline.sources.tables import latest_version

# Common words and emoticons by valence (-4 to 4). For demos only; too small for reliable scores.
STARTER_LEXICON = {
    3.0: "amazing awesome brilliant excellent fantastic love perfect superb thrilled wonderful <3",
    2.5: "beautiful best delighted great happy joy lovely :d",
    2.0: "enjoy excited fun glad good grateful pleased proud win :) :-)",
    1.5: "better cool helpful hope lucky nice smile thanks ;)",
    1.0: "calm decent fair fine okay",
    -1.0: "boring delayed meh slow tired :/",
    -1.5: "annoying broken lost problem sorry worried wrong",
    -2.0: "bad disappointed fail poor rude sad unhappy upset worse :( :-(",
    -2.5: "angry cruel hurt miserable ugly useless :'(",
    -3.0: "awful disaster disgusting furious hate horrible terrible worst",
}

# Common words that modify the valence of a following lexicon word, grouped by kind.
STARTER_RULE_WORDS = {
    "booster": "absolutely deeply extremely incredibly really so super totally truly utterly very",
    "dampener": "almost barely kinda mildly partly slightly somewhat",
    "negator": "aren't can't didn't doesn't don't hardly isn't never not wasn't without won't",
}


def _starter_table(
    spark: SparkSession, groups: Mapping[float | str, str], value_col: str
) -> DataFrame:
    entries = {
        token: value for value, tokens in groups.items() for token in tokens.split()
    }
    return create_word_table(spark, entries, value_col)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon from Parquet, or from a ``.txt`` or ``.tsv`` file in the published format.

    In text files, each line holds a tab-separated token and valence; extra fields are ignored.
    Tokens are lowercased, then deduplicated by averaging their valences. For a versioned Parquet
    directory, the latest version is read.
    """
    if not path.endswith((".txt", ".tsv")):
        return spark.read.schema(schemas.LEXICON_SCHEMA).parquet(
            latest_version(spark, path) or path
        )
    fields = split("value", "\t")
    return (
        spark.read.text(path)
        .filter(trim("value") != "")
        .groupBy(lower(fields[0]).alias("token"))
        .agg(avg(fields[1].cast("double")).alias("valence"))
    )


def load_scorer(
    spark: SparkSession,
    lexicon_path: str | None = None,
    rule_words_path: str | None = None,
) -> Scorer:
    """Build a scorer from the given files, falling back to the starter words for omitted paths."""
    if lexicon_path:
        lexicon = read_lexicon(spark, lexicon_path)
    else:
        lexicon = _starter_table(spark, STARTER_LEXICON, "valence")
    if rule_words_path:
        rule_words = spark.read.schema(schemas.RULE_WORDS_SCHEMA).parquet(
            rule_words_path
        )
    else:
        rule_words = _starter_table(spark, STARTER_RULE_WORDS, "kind")
    return Scorer(lexicon, rule_words)
