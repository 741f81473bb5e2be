"""Fit lexicon valences to human ratings and suggest words missing from the lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    log,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from moodline.functions import valence
from moodline.learning.ratings import load_ratings
from moodline.operators.copies import with_text_features
from moodline.operators.scoring import Scorer, with_sentiment
from moodline.operators.tuning import join_lookup
from moodline.session import materialize, stage, work_folder
from moodline.sources.archive import Archive
from moodline.sources.tables import next_version, write_with_success_marker


def fit_valences(
    labels: DataFrame,
    posts: DataFrame,
    lexicon: DataFrame,
    scorer: Scorer,
    penalty: float,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit a ridge regression and return the lexicon with ``n_posts`` and ``fitted_valence``.

    A post's prediction is the mean weight of its lexicon hits, with negated hits scaled as in the
    scorer. Its target is twice its polarity. ``penalty`` regularizes each weight towards its
    original valence. Every fitted value is within ``tolerance`` of the optimum.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("The penalty and the tolerance must be positive.")

    def hit_to_feature(hit: Column) -> Column:
        factor = when(valence.n_negators(hit) > 0, valence.NEGATION_FACTOR).otherwise(
            1.0
        )
        fields = hit.token.alias("token"), hit.valence.alias("valence")
        return struct(*fields, (factor / size("hits")).alias("x"))

    def extract_features(texts: DataFrame) -> DataFrame:
        return scorer.read(texts).select(
            "post_id", transform("hits", hit_to_feature).alias("features")
        )

    x = col("x")
    prediction = aggregate("features", lit(0.0), lambda acc, f: acc + f.x * f.valence)
    design_matrix = stage(
        with_text_features(labels, posts, extract_features)
        .withColumn("miss", 2 * col("polarity") - prediction)
        .select("post_id", "miss", inline("features"))
        .groupBy("post_id", "miss", "token")
        .agg(F.sum(x).alias("x"))
    )
    token_stats = stage(
        design_matrix.groupBy("token").agg(
            count("*").alias("n_posts"),
            F.sum(x * col("miss")).alias("residual"),
            (F.sum(x * x) + penalty).alias("diagonal"),
        )
    )
    # No eigenvalue is below the penalty, so this residual bounds the error by the tolerance.
    solution = _conjugate_gradients(
        design_matrix, token_stats, penalty, max_residual=tolerance * penalty
    )
    return lexicon.join(solution, "token", "left").select(
        "token",
        "valence",
        coalesce("n_posts", lit(0)).alias("n_posts"),
        coalesce(col("valence") + col("change"), "valence").alias("fitted_valence"),
    )


def _conjugate_gradients(
    design_matrix: DataFrame,
    token_stats: DataFrame,
    penalty: float,
    max_residual: float,
) -> DataFrame:
    """Solve (X'X + penalty * I) change = residual for ``change``, with Jacobi preconditioning.

    Each vector is a column of the token table, and only dot products are collected to the driver.
    X'X is never materialized, since it would need an entry for every pair of tokens.
    """
    delta, residual, direction, matvec, diagonal = map(
        col, ["change", "residual", "direction", "image", "diagonal"]
    )
    state = token_stats.withColumns(
        {"change": lit(0.0), "direction": residual / diagonal}
    )
    n_tokens, residual_sq = state.agg(
        count("*"), zeroifnull(F.sum(residual**2))
    ).first()

    def with_matvec(state: DataFrame) -> DataFrame:
        weights = state.select("token", direction)
        weighted = join_lookup(
            design_matrix, weights, "token", spread_by="post_id", table_rows=n_tokens
        )
        prediction = F.sum(col("x") * direction).over(Window.partitionBy("post_id"))
        terms = weighted.select(
            "token", (col("x") * prediction).alias("image")
        ).unionByName(
            state.withColumn("image", penalty * direction), allowMissingColumns=True
        )
        return terms.groupBy("token").agg(
            *(F.sum(name).alias(name) for name in terms.columns[1:])
        )

    norm_terms = [residual**2, -2 * residual * matvec, matvec**2]
    products = [
        direction * matvec,
        *norm_terms,
        *(term / diagonal for term in norm_terms),
    ]
    while residual_sq > max_residual**2:
        state = stage(with_matvec(state))
        curvature, *sums = state.agg(*map(F.sum, products)).first()
        coeffs, precond_coeffs = sums[:3], sums[3:]
        step = precond_coeffs[0] / curvature
        # Both squared norms of the next residual are quadratic in the step, which saves a pass.
        residual_sq, precond_sq = (
            a + step * b + step**2 * c for a, b, c in (coeffs, precond_coeffs)
        )
        updates = {
            "change": delta + step * direction,
            "residual": residual - step * matvec,
        }
        next_direction = residual / diagonal + direction * (
            precond_sq / precond_coeffs[0]
        )
        state = state.withColumns(updates).withColumn("direction", next_direction)
    return state


def fit_lexicon_valences(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = 5.0,
    output: str | None = None,
) -> DataFrame:
    """Fit the lexicon to human ratings, keeping rarely seen tokens near their original valence.

    The fitted lexicon is written as a new version in ``output``, ready for use by a scorer.
    """
    archive = Archive(spark, data_dir)
    output = output or work_folder(spark, "fitted-lexicon")
    tables = (
        load_ratings(archive, "train"),
        archive.table("posts"),
        archive.table("lexicon"),
    )
    fitted = fit_valences(*tables, archive.scorer(), penalty)
    new_lexicon = fitted.select("token", col("fitted_valence").alias("valence"))
    write_with_success_marker(new_lexicon, next_version(spark, output))
    return fitted


def compute_word_log_odds(
    posts: DataFrame, scorer: Scorer, min_posts: int
) -> DataFrame:
    """Compute the positive-to-negative log odds of each word outside the scorer's vocabulary."""
    polarity = col("polarity")
    token = col("token")
    # Append a null sentinel to every post to get the totals in the same pass.
    tokens = array_append(array_distinct("tokens"), lit(None).cast("string"))
    counts = materialize(
        with_sentiment(
            scorer.read(posts.select("post_id", "text").distinct(), keep_tokens=True)
        )
        .withColumn("polarity", valence.polarity(col("compound")))
        .select(polarity, explode(tokens).alias("token"))
        .groupBy(token)
        .agg(
            count_if(polarity > 0).alias("n_positive"),
            count_if(polarity < 0).alias("n_negative"),
        )
        .filter(token.isNull() | (col("n_positive") + col("n_negative") >= min_posts))
    )
    _, total_positive, total_negative = counts.filter(token.isNull()).first() or (
        None,
        0,
        0,
    )
    positive_rate = (col("n_positive") + 1) / (total_positive + 2)
    negative_rate = (col("n_negative") + 1) / (total_negative + 2)
    candidates = counts.filter(token.rlike(r"\A\p{L}+\z")).join(
        scorer.vocabulary, "token", "anti"
    )
    return candidates.withColumn("leaning", log(positive_rate / negative_rate))


def expand_lexicon(
    spark: SparkSession, data_dir: str, *, min_posts: int = 5
) -> DataFrame:
    """Estimate the polarity of slang and other out-of-vocabulary words from original posts."""
    archive = Archive(spark, data_dir)
    originals = archive.english_posts(spread=False).filter("repost_of is null")
    return compute_word_log_odds(originals, archive.scorer(), min_posts)
