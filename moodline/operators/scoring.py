"""Score a DataFrame's text column against a sentiment lexicon."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    struct,
    substring_index,
    unix_micros,
    when,
)

from moodline.functions import tokens, valence
from moodline.functions.text import digest
from moodline.operators.tuning import collect_if_small, join_salted, with_column_once
from moodline.session import materialize


class Scorer:
    """Scores texts using a lexicon (token, valence) and rule words (token, kind).

    Up to ``max_broadcast_rows`` entries are broadcast, so scoring needs no shuffle. A larger
    lexicon is joined to the texts instead. Streams are scored per micro-batch and can use either
    strategy.

    With ``phrases``, multi-word entries match consecutive tokens. With ``as_of``, the lexicon must
    come from :func:`moodline.operators.lexicon.build_valence_history`, and each row gets a
    point-in-time lookup at the timestamp in that column.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        rule_words: DataFrame,
        max_broadcast_rows: int | None = None,
        *,
        phrases: bool = False,
        as_of: str | None = None,
    ):
        if phrases and as_of:
            raise ValueError(
                "Phrases cannot be read from a lexicon that changes over time."
            )
        self._options = {
            "phrases": phrases,
            "moment": unix_micros(as_of) if as_of else None,
        }
        valences = lexicon.select("token", "valence", *(["since"] if as_of else []))
        self.vocabulary = valences.unionByName(
            rule_words.select("token", "kind"), allowMissingColumns=True
        )
        self._broadcast = None
        if (table := collect_if_small(self.vocabulary, max_broadcast_rows)) is not None:
            entries = table.to_struct_array().combine_chunks()
            self._broadcast = lexicon.sparkSession.sparkContext.broadcast(entries)

    def read(
        self, df: DataFrame, only: Column | None = None, keep_tokens: bool = False
    ) -> DataFrame:
        """Add the features that :func:`moodline.functions.tokens.read` extracts from ``text``.

        Rows that do not satisfy the ``only`` predicate are treated as having null text.
        """
        prepared_df = df if self._broadcast else self._with_entries(df)
        text = col("text") if only is None else when(only, col("text"))
        vocabulary = self._broadcast or col("_entries")
        features = tokens.read(text, vocabulary, keep_tokens, **self._options)
        return with_column_once(prepared_df, "_reading", features).select(
            *df.columns, "_reading.*"
        )

    def score(self, df: DataFrame, only: Column | None = None) -> DataFrame:
        """Add ``compound`` in [-1, 1] and ``sentiment`` in [0, 1]; both are null for null text."""
        return with_sentiment(self.read(df, only)).select(
            *df.columns, "compound", "sentiment"
        )

    def _with_entries(self, df: DataFrame) -> DataFrame:
        """Add ``_entries``: the vocabulary entries needed to score each row's text."""
        keyed_df = df.withColumn("_digest", digest("text"))
        lookup_keys = keyed_df.select(
            "_digest", explode(tokens.lookup_keys("text")).alias("piece")
        )
        entries_by_first_word = self.vocabulary.select(
            substring_index("token", " ", 1).alias("piece"), struct("*").alias("entry")
        )
        entries = (
            join_salted(
                materialize(lookup_keys.distinct()),
                entries_by_first_word,
                "piece",
                "_digest",
            )
            .groupBy("_digest")
            .agg(collect_list("entry").alias("_entries"))
        )
        return keyed_df.join(materialize(entries), "_digest", "left").drop("_digest")


def create_word_table(
    spark: SparkSession, entries: Mapping[str, float | str], value_col: str
) -> DataFrame:
    """Create a DataFrame with columns ``token`` and ``value_col`` from a small mapping."""
    return spark.createDataFrame(
        pa.table({"token": list(entries), value_col: list(entries.values())})
    )


@lru_cache(maxsize=1)
def _standard_compound(context: SparkContext) -> Column:
    """Build the default compound expression, cached per context to save hundreds of JVM calls."""
    return valence.compound()


def with_sentiment(features_df: DataFrame) -> DataFrame:
    """Add ``compound`` and ``sentiment`` to the output of :meth:`Scorer.read`."""
    scored_df = features_df.withColumn(
        "compound", _standard_compound(features_df.sparkSession.sparkContext)
    )
    return scored_df.withColumn("sentiment", valence.rescale(col("compound")))
