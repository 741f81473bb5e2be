"""Reports on tracked terms.

Most take ``matches``: one row per term_id and post_id, with the post's compound and sentiment.
Matches can be heavily skewed towards one term, so every report aggregates or ranks within each
partition before it shuffles by term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    nullif,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from moodline import defaults
from moodline.functions import valence
from moodline.functions.clock import HOUR, shift_timestamp, utc_day
from moodline.operators.copies import deduplicate_posts, with_texts
from moodline.operators.matching import TermMatcher
from moodline.operators.ordered import merge_runs, top_k
from moodline.operators.score_details import explode_passages
from moodline.operators.scoring import Scorer, with_sentiment
from moodline.operators.windows import (
    count_and_mean,
    count_and_total,
    explode_to_following_buckets,
    exact_mean,
    exact_total,
    hour_start,
    pooled_count_and_mean,
)
from moodline.session import materialize

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14


def scored_matches(
    posts: DataFrame, scorer: Scorer, matcher: TermMatcher, *columns: Column | str
) -> DataFrame:
    """Return one row per post and matching term, with its scores and the given columns."""
    return deduplicate_posts(matcher.match(posts, scorer.score), "term_id", *columns)


def hourly_means(matches: DataFrame) -> DataFrame:
    """Compute the post count and mean sentiment per term and non-empty UTC hour."""
    return matches.groupBy("term_id", hour_start()).agg(*count_and_mean())


def hourly_dashboard(
    posts: DataFrame, scorer: Scorer, matcher: TermMatcher
) -> DataFrame:
    """Compute volume, mean sentiment, polarity counts and share of voice per term and hour.

    A post that matches several terms counts once in the hourly total, under its first term.
    """
    polarity = valence.polarity(col("compound"))
    n_posts = F.sum("n_first").over(Window.partitionBy("hour_start"))
    return (
        matcher.match(posts, scorer.score)
        .groupBy("post_id", hour_start(), "compound")
        .agg(collect_set("term_id").alias("term_ids"))
        .select(
            "hour_start", "compound", posexplode("term_ids").alias("index", "term_id")
        )
        .groupBy("term_id", "hour_start")
        .agg(
            count("*").alias("n"),
            avg(valence.rescale(col("compound"))).alias("avg_sentiment"),
            count_if(polarity == 1).alias("n_positive"),
            count_if(polarity == 0).alias("n_neutral"),
            count_if(polarity == -1).alias("n_negative"),
            count_if(col("index") == 0).alias("n_first"),
        )
        .withColumn("share_of_voice", col("n") / n_posts)
        .drop("n_first")
    )


def weighted_daily_means(matches: DataFrame) -> DataFrame:
    """Compute plain, per-author, follower-weighted and repost-free means per term and day."""
    sentiment = col("sentiment")
    has_author = col("author_id").isNotNull()
    reach = when(col("followers") > 0, col("followers").cast("double"))
    original_sentiment = when(col("repost_of").isNull(), sentiment)
    per_author = matches.groupBy(
        "term_id", utc_day("ts").alias("utc_day"), "author_id"
    ).agg(
        *count_and_total(),
        F.sum(reach).alias("reach"),
        F.sum(reach * sentiment).alias("reach_total"),
        count(original_sentiment).alias("n_original"),
        F.sum(original_sentiment).alias("original_total"),
    )
    return per_author.groupBy("term_id", "utc_day").agg(
        *pooled_count_and_mean(),
        count("author_id").alias("n_authors"),
        avg(when(has_author, col("total") / col("n"))).alias("author_sentiment"),
        try_divide(F.sum("reach_total"), F.sum("reach")).alias("reach_sentiment"),
        try_divide(F.sum("original_total"), F.sum("n_original")).alias(
            "original_sentiment"
        ),
    )


def decompose_daily_shifts(matches: DataFrame) -> DataFrame:
    """Measure how much of each term's day-over-day sentiment change is due to returning authors.

    ``same_voices_sentiment`` is the previous day's mean, recomputed with each returning author's
    sentiment replaced by their mean on the current day.
    """
    author_keys = ["term_id", "utc_day", "author_id"]
    n, total, prior_n, prior_total = map(col, ["n", "total", "prior_n", "prior_total"])

    def sum_at_lag(lag_days: int, value: Column) -> Column:
        return F.sum(when(col("age") == lag_days, value))

    return (
        matches.select("*", explode(lit([0, 1])).alias("age"))
        .withColumn("utc_day", date_add(utc_day("ts"), "age"))
        .groupBy(author_keys)
        .agg(
            sum_at_lag(0, lit(1)).alias("n"),
            sum_at_lag(0, col("sentiment")).alias("total"),
            sum_at_lag(1, lit(1)).alias("prior_n"),
            sum_at_lag(1, col("sentiment")).alias("prior_total"),
        )
        .groupBy("term_id", "utc_day")
        .agg(
            count(n + prior_n).alias("n_returning"),
            count_if(prior_n.isNull()).alias("n_joined"),
            count_if(n.isNull()).alias("n_left"),
            (F.sum(prior_total) / F.sum(prior_n)).alias("prior_sentiment"),
            (F.sum(coalesce(prior_n * total / n, prior_total)) / F.sum(prior_n)).alias(
                "same_voices_sentiment"
            ),
            (F.sum(total) / F.sum(n)).alias("avg_sentiment"),
        )
        .dropna(subset=["prior_sentiment", "avg_sentiment"])
    )


def extreme_posts(matches: DataFrame, posts: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` strongest posts per term, day and polarity, fetching only their texts."""
    compound = col("compound")
    polarity = when(compound > 0, "positive").otherwise("negative")
    labelled = matches.withColumns({"utc_day": utc_day("ts"), "side": polarity})
    keys = ["term_id", "utc_day", "side"]
    ranked = top_k(labelled, keys, [F.abs(compound).desc(), "post_id"], k).filter(
        compound != 0
    )
    return with_texts(
        materialize(ranked.select(*keys, "place", "post_id", "compound")), posts
    )


def top_contributing_words(
    posts: DataFrame, scorer: Scorer, matcher: TermMatcher, k: int
) -> DataFrame:
    """Return the ``k`` most frequent words per term and sign of their rule-adjusted valence."""
    contributions = transform(
        "hits",
        lambda hit: struct(
            hit.token.alias("token"), valence.adjusted(hit).alias("value")
        ),
    )
    # A post's lexicon hits are as large as its text, so deduplicate before scoring here.
    deduped = posts.select("post_id", "text").distinct()
    value = col("value")
    word_counts = (
        matcher.match(
            deduped, lambda df: scorer.read(df).withColumn("pushes", contributions)
        )
        .select("term_id", inline_outer("pushes"))
        .filter(value != 0)
        .groupBy(
            "term_id", when(value > 0, "up").otherwise("down").alias("side"), "token"
        )
        .agg(count("*").alias("n_hits"), F.sum(value).alias("total_valence"))
    )
    return top_k(word_counts, ["term_id", "side"], [desc("n_hits"), "token"], k).select(
        "term_id", "side", "place", "token", "n_hits", "total_valence"
    )


def detect_spikes(
    matches: DataFrame,
    baseline_hours: int = 24,
    min_posts: int = 3,
    min_baseline_posts: int = 10,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag spikes by the z-score of each term's hourly mean against the preceding hours' posts.

    Sums use fixed-point integers (ten-thousandths), so a constant baseline has exactly 0 variance.
    """
    compound_e4 = valence.to_fixed_point(col("compound")).cast("long")
    hourly_stats = matches.groupBy("term_id", hour_start()).agg(
        count("*").alias("n"),
        exact_total(),
        F.sum((compound_e4 * compound_e4).cast("decimal(14, 0)")).alias("squares"),
    )
    is_current = col("age") == 0
    with_baseline = (
        explode_to_following_buckets(hourly_stats, "hour_start", HOUR, baseline_hours)
        .groupBy("term_id", "hour_start")
        .agg(
            *[
                F.sum(when(is_current, col(name))).alias(name)
                for name in ("n", "total_e4")
            ],
            *[
                F.sum(when(~is_current, col(name)).otherwise(0)).alias(f"base_{name}")
                for name in ("n", "total_e4", "squares")
            ],
        )
        .filter(col("n").isNotNull())
    )
    n = col("n")
    base_n = col("base_n")
    z = col("z")
    base_total = col("base_total_e4").cast("decimal(18, 0)")
    var_numerator = (
        base_n.cast("decimal(13, 0)") * col("base_squares") - base_total * base_total
    )
    stddev = sqrt(var_numerator.cast("double") / base_n / (base_n - 1))
    mean_diff = col("total_e4") / n - col("base_total_e4") / base_n
    is_testable = (
        (n >= min_posts) & (base_n >= min_baseline_posts) & (var_numerator > 0)
    )
    return with_baseline.select(
        "term_id",
        "hour_start",
        n,
        exact_mean().alias("avg_sentiment"),
        base_n,
        exact_mean("base_total_e4", "base_n").alias("base_sentiment"),
        when(is_testable, mean_diff * sqrt(n) / stddev).alias("z"),
    ).withColumn(
        "annotation",
        when(z >= threshold, "up").when(z <= -threshold, "down").otherwise("none"),
    )


def negative_episodes(matches: DataFrame, min_hours: int) -> DataFrame:
    """Find each term's runs of at least ``min_hours`` hours, each with a negative compound sum."""
    negative_hours = (
        matches.groupBy("term_id", hour_start())
        .agg(count("*").alias("n"), exact_total())
        .filter(col("total_e4") < 0)
        .withColumns({"last_ts": col("hour_start"), "n_hours": lit(1)})
        .withColumnRenamed("hour_start", "first_ts")
    )
    return (
        merge_runs(negative_hours, ["term_id"], HOUR)
        .filter(col("n_hours") >= min_hours)
        .select(
            "term_id",
            col("first_ts").alias("episode_start"),
            shift_timestamp("last_ts", HOUR).alias("episode_end"),
            col("n_hours").cast("int"),
            "n",
            exact_mean().alias("avg_sentiment"),
        )
    )


def context_sentiment(
    posts: DataFrame, scorer: Scorer, matcher: TermMatcher
) -> DataFrame:
    """Compare each post's sentiment with the mean of its sentences that mention each term."""
    is_sentence = col("is_sentence")
    sentiment = col("sentiment")
    return (
        scored_matches(
            explode_passages(posts),
            scorer,
            matcher,
            "passage_no",
            "is_sentence",
            "is_whole",
        )
        .groupBy("term_id", "post_id")
        .agg(
            count_if(is_sentence).cast("int").alias("n_sentences"),
            avg(when(is_sentence, sentiment)).alias("context_sentiment"),
            F.max(when(col("is_whole"), sentiment)).alias("post_sentiment"),
        )
    )


def term_valence_bias(
    posts: DataFrame, scorer: Scorer, matcher: TermMatcher
) -> DataFrame:
    """Compute mean sentiment per term and hour, with and without the term's own valence."""
    masked = matcher.match(
        posts, lambda df: with_sentiment(scorer.read(df))
    ).withColumn("other_hits", F.filter("hits", lambda hit: hit.token != col("term")))
    return (
        deduplicate_posts(
            masked,
            "term_id",
            hour_start(),
            valence.compound("other_hits").alias("masked"),
            ((size("hits") > 0) & (size("other_hits") == 0)).alias("only_term"),
        )
        .groupBy("term_id", "hour_start")
        .agg(
            *count_and_mean(),
            avg(valence.rescale(col("masked"))).alias("masked_sentiment"),
            count_if("only_term").alias("n_only_term"),
        )
    )


def lexicon_shares(posts: DataFrame, scorer: Scorer, matcher: TermMatcher) -> DataFrame:
    """Compute the share and mean sentiment of posts with a lexicon hit, per term and day."""
    matched = matcher.match(posts, lambda df: with_sentiment(scorer.read(df)))
    is_covered = col("is_covered")
    return (
        deduplicate_posts(
            matched, "term_id", "ts", (size("hits") > 0).alias("is_covered")
        )
        .groupBy("term_id", utc_day("ts").alias("utc_day"))
        .agg(
            *count_and_mean(),
            avg(is_covered.cast("int")).alias("covered_share"),
            avg(when(is_covered, col("sentiment"))).alias("covered_sentiment"),
        )
    )


def language_shares(
    posts: DataFrame, matcher: TermMatcher, monitored_lang: str = defaults.LANGUAGE
) -> DataFrame:
    """Compute each term's distribution of posts by language; a missing language counts as "und"."""
    lang = coalesce(nullif("lang", lit("")), lit("und")).alias("lang")
    counts = (
        matcher.match(posts)
        .select("term_id", "post_id", lang)
        .distinct()
        .groupBy("term_id", "lang")
        .agg(count("*").alias("n"))
    )
    share = col("n") / F.sum("n").over(Window.partitionBy("term_id"))
    return counts.withColumns(
        {"share": share, "monitored": col("lang") == monitored_lang}
    )


def author_sketches(posts: DataFrame, matcher: TermMatcher) -> DataFrame:
    """Compute the post count and a HyperLogLog sketch of ``authors`` per term and day."""
    return (
        matcher.match(posts)
        .select("term_id", "post_id", utc_day("ts").alias("utc_day"), "author_id")
        .distinct()
        .groupBy("term_id", "utc_day")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("author_id", _SKETCH_BITS).alias("authors"),
        )
    )


def estimate_authors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct authors per term over the given days."""
    cumulative = hll_union_agg("authors").over(
        Window.partitionBy("term_id").orderBy("utc_day")
    )
    return sketches.select(
        "term_id",
        "utc_day",
        "n",
        hll_sketch_estimate("authors").alias("day_authors"),
        hll_sketch_estimate(cumulative).alias("authors_so_far"),
    )
