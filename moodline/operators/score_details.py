"""Detailed scoring: polarity proportions, phrases, explanations, sentence scores and sampling."""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from moodline.functions import phrases, valence
from moodline.functions.text import split_sentences
from moodline.operators.copies import with_texts
from moodline.operators.ordered import top_k
from moodline.operators.scoring import Scorer, with_sentiment, create_word_table
from moodline.operators.windows import hour_start
from moodline.session import materialize


def with_polarity(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add a ``polarity`` struct with neg, neu and pos proportions (summing to 1) and compound.

    A token's weight is 1 plus its absolute adjusted valence. Punctuation emphasis is added to the
    dominant polarity.
    """

    def filter_by_sign(sign: int) -> Column:
        return F.filter("_values", lambda value: value * sign > 0)

    def sum_weights(sign: int) -> Column:
        return aggregate(
            filter_by_sign(sign), lit(0.0), lambda acc, x: acc + F.abs(x) + 1
        )

    neg, neu, pos, gain = (col(name) for name in ("_neg", "_neu", "_pos", "_gain"))
    valence_sign = aggregate(
        "_values", lit(0.0), lambda acc, x: acc + x, valence.leaning
    )
    dominant_sign = valence.leaning(pos - neg)
    weighted_df = (
        with_sentiment(scorer.read(df))
        .withColumn("_values", transform("hits", lambda hit: valence.adjusted(hit)))
        .withColumn("_gain", F.abs(valence_sign) * valence.punctuation_gain())
        .withColumns(
            {
                "_neg": sum_weights(-1),
                "_neu": col("n_tokens")
                - size(filter_by_sign(-1))
                - size(filter_by_sign(1)),
                "_pos": sum_weights(1),
            }
        )
        .withColumns(
            {
                "_neg": when(dominant_sign < 0, neg + gain).otherwise(neg),
                "_pos": when(dominant_sign > 0, pos + gain).otherwise(pos),
            }
        )
    )
    total_weight = when(col("n_tokens") > 0, neg + neu + pos).when(
        col("text").isNotNull(), 1.0
    )
    proportions = [
        (col(f"_{name}") / total_weight).alias(name) for name in ("neg", "neu", "pos")
    ]
    return weighted_df.select(
        *df.columns, struct(*proportions, "compound").alias("polarity")
    )


def score_with_phrases(
    df: DataFrame,
    lexicon: DataFrame,
    rule_words: DataFrame,
    idioms: DataFrame | None = None,
) -> DataFrame:
    """Add the ``compound`` score using all rules, including :mod:`moodline.functions.phrases`.

    ``idioms`` (phrase, valence) extend the built-in idioms and take precedence over them.
    """

    def upsert_entries(target_df: DataFrame, entries: DataFrame) -> DataFrame:
        return (
            target_df.join(entries, "token", "anti")
            .select(entries.columns)
            .union(entries)
        )

    spark = df.sparkSession
    valences = upsert_entries(
        lexicon, create_word_table(spark, phrases.IDIOMS, "valence")
    )
    if idioms is not None:
        valences = upsert_entries(
            valences, idioms.select(col("phrase").alias("token"), "valence")
        )
    rule_entries = upsert_entries(
        rule_words, create_word_table(spark, phrases.RULE_PHRASES, "kind")
    )
    compound = valence.compute_compound(
        "hits", phrases.adjusted, valence.punctuation_gain()
    )
    features_df = Scorer(valences, rule_entries, phrases=True).read(df)
    return features_df.select(*df.columns, compound.alias("compound"))


def explain(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return one row per lexicon match in a post, with its base and rule-adjusted valence."""
    hit = col("hit")
    return (
        scorer.read(posts)
        .select("post_id", explode("hits").alias("hit"))
        .select(
            "post_id",
            "hit.token_no",
            "hit.token",
            "hit.valence",
            valence.n_negators(hit).alias("n_negators"),
            valence.adjusted(hit).alias("adjusted"),
        )
        .distinct()
    )


def rule_effects(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Measure how scores change when each rule is disabled in turn, tokenizing texts only once."""
    rule_names = [rule.name for rule in fields(valence.Rules)]
    ablated_scores = [
        valence.compound(rules=valence.Rules(**{name: False})).alias(name)
        for name in rule_names
    ]
    scores = (
        with_sentiment(scorer.read(posts))
        .select("post_id", "compound", *ablated_scores)
        .distinct()
    )
    compound = col("compound")
    effects = [
        struct(
            lit(name).alias("rule_name"),
            count("*").alias("n"),
            count_if(col(name) != compound).alias("n_changed"),
            count_if(col(name) * compound < 0).alias("n_flipped"),
            avg(F.abs(col(name) - compound)).alias("mean_abs_change"),
            avg(valence.rescale(col(name))).alias("avg_sentiment"),
        )
        for name in rule_names
    ]
    return scores.agg(array(effects).alias("effects")).select(inline("effects"))


def explode_passages(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per sentence, plus one row for the full text.

    ``passage_no`` identifies each passage. A single-sentence text produces one row, flagged as
    both ``is_sentence`` and ``is_whole``.
    """
    sentences = col("_sentences")
    passage_no = col("passage_no")
    is_single_sentence = size(sentences) == 1
    passages = when(is_single_sentence, sentences).otherwise(
        array_prepend(sentences, col("_whole"))
    )
    return (
        df.withColumn("_sentences", split_sentences("text"))
        .withColumnRenamed("text", "_whole")
        .withColumn("_single", is_single_sentence)
        .select("*", posexplode_outer(passages).alias("passage_no", "text"))
        .withColumn("is_whole", passage_no == 0)
        .withColumn("is_sentence", (passage_no > 0) | col("_single"))
        .drop("_sentences", "_whole", "_single")
    )


def sentence_summaries(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute sentence-level sentiment statistics and the full-text sentiment per doc_id."""
    is_nonempty_sentence = col("is_sentence") & (col("n_tokens") > 0)
    sentence_sentiment = when(is_nonempty_sentence, col("sentiment"))
    return (
        with_sentiment(scorer.read(explode_passages(documents)))
        .groupBy("doc_id")
        .agg(
            count_if(is_nonempty_sentence).cast("int").alias("n_sentences"),
            count_if(is_nonempty_sentence & (col("compound") != 0))
            .cast("int")
            .alias("n_polar"),
            avg(sentence_sentiment).alias("avg_sentiment"),
            F.min(sentence_sentiment).alias("low"),
            F.max(sentence_sentiment).alias("high"),
            F.max(when(col("is_whole"), col("sentiment"))).alias("whole_sentiment"),
        )
    )


def sampled_hourly_means(
    posts: DataFrame, scorer: Scorer, sample_size: int, seed: int
) -> DataFrame:
    """Estimate hourly mean sentiment by scoring at most ``sample_size`` posts per hour.

    Posts with the smallest seeded hash of their ID are selected. The sample is uniform, without
    replacement, and independent of row order and partitioning.
    """
    post_ids = posts.select("post_id", hour_start()).distinct()
    hourly_counts = post_ids.groupBy("hour_start").agg(count("*").alias("n"))
    sampled_ids = top_k(
        post_ids,
        ["hour_start"],
        [xxhash64(lit(seed), "post_id"), "post_id"],
        sample_size,
    )
    sample = materialize(sampled_ids.join(hourly_counts, "hour_start").drop("place"))
    return (
        scorer.score(with_texts(sample, posts))
        .groupBy("hour_start", "n")
        .agg(count("*").alias("n_sampled"), avg("sentiment").alias("est_sentiment"))
    )
