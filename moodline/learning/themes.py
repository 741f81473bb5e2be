"""Cluster the negative posts about each term into recurring themes.

Each term gets its own spherical k-means clustering. All terms are processed together, using joins
and aggregations over (term, wording, word) rows, so even a hot term is spread across partitions.
The ``wording`` column is the hash of a word set; posts with the same word set are clustered as a
single weighted row.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    rint,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from moodline.functions.text import strip_links_and_mentions, words
from moodline.functions.valence import NEUTRAL_BAND
from moodline.operators.matching import TermMatcher
from moodline.operators.ordered import top_k
from moodline.operators.scoring import Scorer
from moodline.operators.tuning import join_lookup
from moodline.operators.windows import (
    count_and_total,
    hour_start,
    pooled_count_and_mean,
)
from moodline.session import materialize
from moodline.sources.archive import Archive

# Fallback theme for complaints that share no distinctive word with any other theme.
OTHER_THEME = 0

# A word is distinctive for a term if it appears in at least _MIN_POSTS of the term's complaints
# and its lift over all posts is at least _MIN_LIFT. This also filters out ubiquitous words.
_MIN_POSTS = 2
_MIN_LIFT = 1.5

_WORD_SET_KEYS = ["term_id", "wording"]
_THEME_KEYS = ["term_id", "theme"]


def _extract_word_set() -> Column:
    """Extract a post's distinct words of three or more letters as a sorted array."""
    tokens = regexp_extract_all(
        lower(strip_links_and_mentions("text")), lit(r"\p{L}{3,}(?:'t)?"), 0
    )
    return sort_array(array_distinct(tokens))


def _document_frequencies(posts: DataFrame) -> DataFrame:
    """Compute the fraction of posts that contain each word, excluding stop words."""
    word = col("word")
    # Append a null sentinel to every post to get the total post count in the same pass.
    exploded_word = explode(
        array_append(_extract_word_set(), lit(None).cast("string"))
    ).alias("word")
    counts = materialize(posts.select(exploded_word).groupBy(word).count())
    _, n_posts = counts.filter(word.isNull()).first() or (None, 1)
    content_words = counts.filter(
        ~word.isin(StopWordsRemover.loadDefaultStopWords("english"))
    )
    return content_words.select(word, (col("count") / n_posts).alias("usual_rate"))


def _weight_distinctive_words(complaints: DataFrame, doc_freqs: DataFrame) -> DataFrame:
    """Weight each word set's distinctive words, normalized so long posts do not dominate."""
    n = col("n")
    occurrences = (
        complaints.groupBy(*_WORD_SET_KEYS, "words")
        .agg(F.sum(n).alias("n"))
        .select(
            *_WORD_SET_KEYS,
            n,
            size("words").alias("length"),
            explode("words").alias("word"),
        )
    )
    lift = n / col("n_complaints") / col("usual_rate")
    distinctive = (
        occurrences.groupBy("term_id", "word")
        .agg(F.sum(n).alias("n"))
        .filter(n >= _MIN_POSTS)
        .join(
            complaints.groupBy("term_id").agg(F.sum(n).alias("n_complaints")), "term_id"
        )
        .join(doc_freqs, "word")
        .filter(lift >= _MIN_LIFT)
        .select("term_id", "word", log(lift).alias("weight"))
    )
    weight = (n * col("weight") / sqrt("length")).alias("weight")
    return occurrences.join(distinctive, ["term_id", "word"]).select(
        *_WORD_SET_KEYS, "word", weight
    )


def _stable_sum(weight: Column) -> Column:
    """Sum and round to six decimal places so that summation order cannot affect tie-breaking."""
    return rint(F.sum(weight) * 1e6) / 1e6


def _sum_word_weights(word_weights: DataFrame, keys: list[str]) -> DataFrame:
    return word_weights.groupBy(*keys, "word").agg(
        _stable_sum(col("weight")).alias("mass")
    )


def _top_words(weight_sums: DataFrame, keys: list[str], k: int) -> DataFrame:
    return top_k(weight_sums, keys, [desc("mass"), "word"], k)


def assign_nearest_themes(word_weights: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each word set to its nearest theme, omitting sets that overlap with no centroid."""
    return (
        join_lookup(
            word_weights.repartition(*_WORD_SET_KEYS),
            centroids,
            ["term_id", "word"],
            spread_by="wording",
        )
        .groupBy(*_WORD_SET_KEYS, "theme")
        .agg(_stable_sum(col("weight") * col("share")).alias("similarity"))
        .groupBy(_WORD_SET_KEYS)
        .agg(max_by("theme", struct("similarity", -col("theme"))).alias("theme"))
    )


def compute_theme_centroids(
    word_weights: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute the total (``mass``) and L2-normalized (``share``) weight per theme and word."""
    weight_sums = materialize(
        _sum_word_weights(word_weights.join(assignments, _WORD_SET_KEYS), _THEME_KEYS)
    )
    l2_norm = sqrt(F.sum(col("mass") ** 2)).alias("length")
    norms = materialize(weight_sums.groupBy(_THEME_KEYS).agg(l2_norm))
    with_norms = join_lookup(weight_sums, norms, _THEME_KEYS, spread_by="word")
    return with_norms.withColumn("share", col("mass") / col("length"))


def cluster_complaints(
    posts: DataFrame,
    scorer: Scorer,
    matcher: TermMatcher,
    *,
    n_themes: int,
    iterations: int,
    n_top_words: int = 5,
) -> DataFrame:
    """Return the theme's top words, negative post count and mean sentiment by term, theme and hour.

    Centroids are seeded with the term's highest-weighted distinctive words. Each negative post is
    assigned to exactly one theme per term it mentions, falling back to :data:`OTHER_THEME`, which
    has no top words.
    """
    posts = posts.select("post_id", "ts", "text").distinct()
    negative_posts = scorer.score(posts).filter(col("compound") <= -NEUTRAL_BAND)
    complaints = materialize(
        matcher.match(negative_posts.withColumn("words", _extract_word_set()))
        .groupBy(
            "term_id", hour_start(), array_except("words", words("term")).alias("words")
        )
        .agg(*count_and_total())
        .withColumn("wording", xxhash64("words"))
    )
    # Exclude the scorer's vocabulary: those words indicate sentiment, not topic.
    doc_freqs = _document_frequencies(posts).join(
        scorer.vocabulary, col("word") == col("token"), "anti"
    )
    word_weights = materialize(_weight_distinctive_words(complaints, doc_freqs))

    seeds = _top_words(
        _sum_word_weights(word_weights, ["term_id"]), ["term_id"], n_themes
    )
    centroids = materialize(
        seeds.withColumns({"theme": col("place"), "share": lit(1.0)})
    )
    for _ in range(iterations):
        centroids = compute_theme_centroids(
            word_weights, assign_nearest_themes(word_weights, centroids)
        )

    ranked_words = sort_array(collect_list(struct("place", "word"))).word
    labels = (
        _top_words(centroids, _THEME_KEYS, n_top_words)
        .groupBy(_THEME_KEYS)
        .agg(array_join(ranked_words, " ").alias("typical_words"))
    )
    return (
        complaints.join(
            assign_nearest_themes(word_weights, centroids), _WORD_SET_KEYS, "left"
        )
        .groupBy(
            "term_id", coalesce("theme", lit(OTHER_THEME)).alias("theme"), "hour_start"
        )
        .agg(*pooled_count_and_mean())
        .join(labels, _THEME_KEYS, "left")
        .select(*_THEME_KEYS, "typical_words", "hour_start", "n", "avg_sentiment")
    )


def discover_complaint_themes(
    spark: SparkSession, data_dir: str, *, n_themes: int = 5, iterations: int = 3
) -> DataFrame:
    """Find recurring themes in each term's negative posts, by hour, to explain sentiment dips."""
    archive = Archive(spark, data_dir)
    posts = archive.english_posts("ts", spread=False)
    return cluster_complaints(
        posts,
        archive.scorer(),
        archive.matcher(),
        n_themes=n_themes,
        iterations=iterations,
    )
