"""Reports across all tracked terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from moodline.operators import correlation, terms
from moodline.operators.matching import TermMatcher
from moodline.session import work_folder
from moodline.sources.archive import Archive
from moodline.sources.tables import PartitionedTable

AUTHOR_SKETCH_SCHEMA = "term_id bigint, utc_day date, n bigint, authors binary"


def load_dated_matches(archive: Archive, *columns: str) -> DataFrame:
    """Return scored English posts with a non-null ``ts``, one row per post and matched term."""
    posts = archive.english_posts("ts")
    return terms.scored_matches(
        posts, archive.scorer(), archive.matcher(), "ts", *columns
    )


def match_tracked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per English post and matched term, with the post's sentiment."""
    archive = Archive(spark, data_dir)
    posts = archive.english_posts()
    matches = terms.scored_matches(posts, archive.scorer(), archive.matcher(), "ts")
    return matches.select("term_id", "post_id", "ts", "sentiment")


def term_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume, mean sentiment, polarity distribution and share of voice per term."""
    archive = Archive(spark, data_dir)
    return terms.hourly_dashboard(
        archive.english_posts("ts"), archive.scorer(), archive.matcher()
    )


def term_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily term means: unweighted, author-averaged, follower-weighted and repost-free."""
    matches = load_dated_matches(
        Archive(spark, data_dir), "author_id", "followers", "repost_of"
    )
    return terms.weighted_daily_means(matches)


def explain_term_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each term's day-over-day sentiment change into tone and author-mix effects."""
    archive = Archive(spark, data_dir)
    posts = archive.english_posts("ts", "author_id")
    columns = ("ts", "author_id")
    matches = terms.scored_matches(posts, archive.scorer(), archive.matcher(), *columns)
    return terms.decompose_daily_shifts(matches)


def term_extreme_posts(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Return the top ``k`` positive and negative posts per term and day, excluding reposts."""
    archive = Archive(spark, data_dir)
    original_posts = archive.english_posts("ts").filter("repost_of is null")
    matches = terms.scored_matches(
        original_posts, archive.scorer(), archive.matcher(), "ts"
    )
    return terms.extreme_posts(matches, archive.table("posts"), k)


def term_sentiment_drivers(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the words that most often raise or lower each term's sentiment."""
    archive = Archive(spark, data_dir)
    posts = archive.english_posts(spread=False)
    return terms.top_contributing_words(posts, archive.scorer(), archive.matcher(), k)


def term_sentiment_spikes(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.0
) -> DataFrame:
    """Return hourly sentiment per term, flagging sharp deviations from the preceding day."""
    return terms.detect_spikes(
        load_dated_matches(Archive(spark, data_dir)), threshold=threshold
    )


def term_negative_episodes(
    spark: SparkSession, data_dir: str, *, min_hours: int = 2
) -> DataFrame:
    """Find runs of consecutive hours with negative sentiment for each term."""
    return terms.negative_episodes(
        load_dated_matches(Archive(spark, data_dir)), min_hours
    )


def term_sentiment_correlation(
    spark: SparkSession, data_dir: str, *, min_hours: int = 12
) -> DataFrame:
    """Compute the pairwise correlation of hourly mean sentiment between terms."""
    series = terms.hourly_means(load_dated_matches(Archive(spark, data_dir)))
    return correlation.correlate(series, min_hours)


def term_context_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the sentences that mention a term, to exclude unrelated sentiment."""
    archive = Archive(spark, data_dir)
    return terms.context_sentiment(
        archive.english_posts(), archive.scorer(), archive.matcher()
    )


def term_self_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a term that is also a lexicon word (e.g. "happy") biases its timeline."""
    archive = Archive(spark, data_dir)
    in_lexicon = lower("term") == col("token")
    biased_terms = archive.table("tracked_terms").join(
        archive.table("lexicon"), in_lexicon, "semi"
    )
    return terms.term_valence_bias(
        archive.english_posts("ts"), archive.scorer(), TermMatcher(biased_terms)
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much posts with no lexicon matches bias each term's mean toward neutral."""
    archive = Archive(spark, data_dir)
    return terms.lexicon_shares(
        archive.english_posts("ts"), archive.scorer(), archive.matcher()
    )


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of each term's posts that the English-only filter excludes."""
    archive = Archive(spark, data_dir)
    return terms.language_shares(archive.texts(), archive.matcher())


def approx_term_authors(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct author counts per term.

    One compact sketch is stored per term and day. Multi-day counts are computed from the stored
    sketches alone, so they include days written by earlier runs.
    """
    archive = Archive(spark, data_dir)
    folder = output or work_folder(spark, "author-sketches")
    sketches = PartitionedTable(spark, folder, AUTHOR_SKETCH_SCHEMA, "utc_day")
    sketches.replace(
        terms.author_sketches(archive.english_posts("ts"), archive.matcher())
    )
    return terms.estimate_authors(sketches.read())
