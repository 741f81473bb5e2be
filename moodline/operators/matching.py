"""Filter posts by language and by the terms they mention."""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
)

from moodline import defaults
from moodline.functions.text import (
    WORD_CHARACTER,
    contains_term,
    extract_whole_word_matches,
    words,
)
from moodline.functions.tokens import extract_known_words
from moodline.operators.tuning import (
    collect_if_small,
    prefilter_by_keys,
    with_column_once,
)


def is_in_language(language: str = defaults.LANGUAGE) -> Column:
    """Return a predicate that checks whether ``lang`` exactly matches the language code."""
    return col("lang") == language


def filter_by_language(
    posts: DataFrame, language: str = defaults.LANGUAGE
) -> DataFrame:
    """Return posts in the given language."""
    return posts.filter(is_in_language(language))


def filter_scorable_posts(posts: DataFrame, *required_cols: str) -> DataFrame:
    """Return English posts where ``text`` and all ``required_cols`` are non-null."""
    for column in ("text", *required_cols):
        posts = posts.filter(col(column).isNotNull())
    return filter_by_language(posts)


def filter_tracked_posts(
    posts: DataFrame, term: str = defaults.TERM, language: str = defaults.LANGUAGE
) -> DataFrame:
    """Return posts in ``language`` that contain ``term`` as a word, hashtag or mention."""
    return filter_by_language(posts, language).filter(contains_term("text", lit(term)))


def _extract_matches(pattern: str) -> Column:
    return regexp_extract_all(lower("text"), lit(pattern), 0)


def _candidate_anchors(spark: SparkSession, terms: pa.Table) -> Column:
    """Extract the words and symbols in ``text`` that match a term's anchor (its join key)."""
    anchor_words = extract_known_words(
        col("text"), spark.sparkContext.broadcast(terms["word"].unique())
    )
    symbols = terms["_anchor"].filter(terms["word"].is_null()).unique().to_pylist()
    return (
        concat(anchor_words, _extract_matches("|".join(map(re.escape, symbols))))
        if symbols
        else anchor_words
    )


def _candidate_ngrams(terms: DataFrame) -> Column:
    """Extract the whole-word n-grams in ``text`` that have the same token count as some term.

    A token is a word or a single symbol that appears in any term.
    """
    word_pattern = f"{WORD_CHARACTER}++"
    token_count = length(regexp_replace("term", word_pattern, "w"))
    ngram_sizes = sorted(terms.agg(collect_set(token_count)).first()[0])
    symbols_df = terms.select(
        explode(split(regexp_replace("term", word_pattern, ""), ""))
    ).distinct()
    symbols = "".join(
        rf"\x{{{ord(symbol):x}}}" for (symbol,) in symbols_df.collect() if symbol
    )
    token_pattern = (
        f"(?:{word_pattern}|[{symbols}])" if symbols else f"(?:{word_pattern})"
    )
    ngrams = [
        extract_whole_word_matches(lower("text"), f"{token_pattern}{{{n}}}+")
        for n in ngram_sizes or [1]
    ]
    return concat(*ngrams)


class TermMatcher:
    """Matches texts against a table of terms (term_id, term) with a single equi-join.

    A text that contains a term must also contain the term's longest word, its anchor. Texts are
    tokenized and joined on that anchor, and only terms that are not a single word need a
    post-join check. The cost per text does not grow with the number of terms.

    Up to ``max_broadcast_rows`` terms are broadcast, and non-anchor words are filtered out before
    the explode. Larger tables use a shuffle join that avoids shuffling the texts: each candidate
    n-gram is itself the join key.
    """

    def __init__(self, terms: DataFrame, max_broadcast_rows: int | None = None):
        term = lower("term")
        words_with_length = transform(
            words(term), lambda w: struct(length(w), w.alias("word"))
        )
        normalized_terms = terms.filter(col("term") != "").select(
            "term_id",
            term.alias("term"),
            array_max(words_with_length)["word"].alias("word"),
        )
        # A term with no words, such as an emoji, uses its first character as the anchor.
        anchored_terms = normalized_terms.withColumn(
            "_anchor", coalesce("word", substring("term", 1, 1))
        )
        anchor_table = collect_if_small(
            anchored_terms.select("word", "_anchor"), max_broadcast_rows
        )
        self._is_small = anchor_table is not None
        if self._is_small:
            is_word = col("word").eqNullSafe(col("term")).alias("_is_word")
            self._terms = broadcast(
                anchored_terms.select("term_id", "term", "_anchor", is_word)
            )
            self._anchors = _candidate_anchors(terms.sparkSession, anchor_table)
        else:
            self._terms = normalized_terms.drop("word")
            self._anchors = _candidate_ngrams(self._terms)

    def match(
        self, df: DataFrame, enrich: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return one row per input row and matching term, with term_id and the lower-cased term.

        ``enrich`` adds expensive columns, such as scores. It runs only on candidate rows, and
        only once per row regardless of how many terms match.
        """
        anchored_df = with_column_once(df, "_anchors", array_distinct(self._anchors))
        anchored_df = anchored_df.filter(size("_anchors") > 0)
        if enrich:
            anchored_df = enrich(anchored_df)
        candidates = anchored_df.withColumn("_anchor", explode("_anchors")).drop(
            "_anchors"
        )
        if not self._is_small:
            ngrams = candidates.withColumnRenamed("_anchor", "term")
            return prefilter_by_keys(ngrams, self._terms, "term", max_rows=0).join(
                self._terms, "term"
            )
        is_match = col("_is_word") | contains_term("text", col("term"))
        return (
            candidates.join(self._terms, "_anchor")
            .filter(is_match)
            .drop("_anchor", "_is_word")
        )
