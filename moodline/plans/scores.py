"""Score the archive, explain the scores and keep them up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodline.functions.valence import rescale
from moodline.operators import lexicon, score_details
from moodline.operators.copies import deduplicate_posts
from moodline.operators.matching import filter_by_language
from moodline.operators.scoring import Scorer
from moodline.session import materialize, work_folder
from moodline.sources.archive import Archive
from moodline.sources.lexicons import read_lexicon
from moodline.sources.tables import (
    KeyedTable,
    latest_version,
    next_version,
    write_with_success_marker,
)


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts with the lexicon and the caps, degree, negation, contrast and punctuation rules."""
    archive = Archive(spark, data_dir)
    return deduplicate_posts(archive.scorer().score(archive.texts()))


def project_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each English post's compound score, the only scorer output that monitors use."""
    archive = Archive(spark, data_dir)
    return deduplicate_posts(archive.scorer().score(archive.english_posts())).drop(
        "sentiment"
    )


def rescale_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each English post's compound score to the chart range [0, 1]; 0.5 is neutral."""
    sentiment = rescale(col("compound")).alias("sentiment")
    return project_compound(spark, data_dir).select("post_id", sentiment)


def score_polarity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's negative, neutral and positive proportions and its compound score."""
    archive = Archive(spark, data_dir)
    scored_posts = score_details.with_polarity(archive.texts(), archive.scorer())
    return scored_posts.select("post_id", "polarity.*").distinct()


def score_special_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts, also handling idioms, "never so", "least", "kind of" and all-caps modifiers."""
    archive = Archive(spark, data_dir)
    word_tables = archive.table("lexicon"), archive.table("rule_words")
    idioms = archive.table("idioms") if archive.has("idioms") else None
    return deduplicate_posts(
        score_details.score_with_phrases(archive.texts(), *word_tables, idioms)
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each score into matched lexicon words and their rule adjustments."""
    archive = Archive(spark, data_dir)
    return score_details.explain(archive.texts(), archive.scorer())


def scoring_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each scoring rule's effect by ablation, disabling one rule at a time."""
    archive = Archive(spark, data_dir)
    return score_details.rule_effects(archive.english_posts(), archive.scorer())


def score_document_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score English documents by sentence, because the compound score saturates on long texts."""
    archive = Archive(spark, data_dir)
    documents = filter_by_language(archive.texts("documents"))
    return score_details.sentence_summaries(documents, archive.scorer())


def sampled_hourly_sentiment(
    spark: SparkSession, data_dir: str, *, size: int = 200, seed: int = 0
) -> DataFrame:
    """Estimate hourly mean sentiment from a random sample of posts to reduce peak scoring load."""
    archive = Archive(spark, data_dir)
    posts = archive.english_posts("ts", spread=False)
    return score_details.sampled_hourly_means(posts, archive.scorer(), size, seed)


def score_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of stored compound scores, keyed by ``post_id``."""
    return KeyedTable(
        spark, f"{folder}/scores", "post_id bigint, compound double", ["post_id"]
    )


def store_lexicon(entries: DataFrame, folder: str) -> DataFrame:
    """Write a new lexicon version if the entries have changed, and return the latest version."""
    spark = entries.sparkSession
    latest = read_lexicon(spark, folder) if latest_version(spark, folder) else None
    if (
        latest is None
        or not entries.exceptAll(latest).union(latest.exceptAll(entries)).isEmpty()
    ):
        write_with_success_marker(entries, next_version(spark, folder))
    return read_lexicon(spark, folder)


def rescore_after_lexicon_edits(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply pending lexicon edits, upsert the scores and return those that changed.

    The edited lexicon is versioned under ``output/lexicon``. Each text is scored with both
    lexicons without a shuffle in between, and only missing or changed scores are upserted. A run
    with new edits or posts gives the same result as a full rebuild; a rerun is idempotent.
    """
    archive = Archive(spark, data_dir)
    output = output or work_folder(spark, "scores")
    new_lexicon = lexicon.apply_edits(
        archive.table("lexicon"), archive.table("lexicon_edits")
    )
    scorer = Scorer(
        store_lexicon(new_lexicon, f"{output}/lexicon"), archive.table("rule_words")
    )
    old_scores = archive.scorer().score(archive.texts().filter("text is not null"))
    posts = old_scores.select("post_id", "text", col("compound").alias("old_compound"))
    rescored_posts = materialize(deduplicate_posts(scorer.score(posts), "old_compound"))

    target_table = score_table(spark, output)
    updates = rescored_posts.join(target_table.read(), ["post_id", "compound"], "anti")
    if not updates.isEmpty():
        target_table.upsert(updates, target_table.last_batch() + 1)
    changes = rescored_posts.filter(col("compound") != col("old_compound"))
    return changes.withColumnsRenamed(
        {"compound": "new_compound", "sentiment": "new_sentiment"}
    )
