"""Evaluate and calibrate the rule-based scorer against human ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from moodline.functions import valence
from moodline.operators.copies import with_text_features, with_texts
from moodline.session import materialize, work_folder
from moodline.sources.archive import Archive
from moodline.sources.tables import latest_version, next_version

# Spark writes this file last, so it marks a fully saved model.
MODEL_MARKER = "data/_SUCCESS"


def load_ratings(archive: Archive, fold: str | None = None) -> DataFrame:
    """Load ratings with a non-null polarity, optionally filtered to one fold."""
    ratings = archive.table("post_labels").filter("polarity is not null")
    return ratings if fold is None else ratings.filter(col("fold") == fold)


def load_rated_posts(archive: Archive, fold: str | None = None) -> DataFrame:
    """Return one row per post with both a rating and text: post_id, polarity, fold and text."""
    return with_texts(load_ratings(archive, fold), archive.table("posts"))


def rated_scores(archive: Archive, fold: str | None = None) -> DataFrame:
    """Like :func:`load_rated_posts`, but return each post's scores instead of its text."""
    return with_text_features(
        load_ratings(archive, fold), archive.table("posts"), archive.scorer().score
    )


def compute_confusion_matrix(scored: DataFrame, bands_pct: Sequence[int]) -> DataFrame:
    """Count each (rating, prediction) pair for every neutral band width."""
    band, n = col("band_pct"), col("n")
    predicted = valence.polarity(col("compound"), band / 100).alias("predicted")
    return (
        scored.select(
            "polarity", "compound", explode(lit(list(bands_pct))).alias("band_pct")
        )
        .groupBy(band, "polarity", predicted)
        .agg(count("*").alias("n"))
        .withColumn(
            "share_of_rated", n / F.sum(n).over(Window.partitionBy(band, "polarity"))
        )
        .withColumn(
            "share_of_predicted",
            n / F.sum(n).over(Window.partitionBy(band, "predicted")),
        )
    )


def evaluate_scorer(
    spark: SparkSession,
    data_dir: str,
    *,
    bands_pct: Sequence[int] = (5, 10, 20, 30, 50),
) -> DataFrame:
    """Compute the scorer's confusion matrix against human ratings for each neutral band.

    On the diagonal, ``share_of_rated`` is recall and ``share_of_predicted`` is precision.
    """
    return compute_confusion_matrix(rated_scores(Archive(spark, data_dir)), bands_pct)


def calibrate_sentiment(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit a model that maps a compound score to the probability of a positive rating.

    The isotonic regression is fit on one row per distinct compound score (at most 20,001). The
    model is saved as a new version in ``output`` for use by :func:`with_calibration`.
    """
    score_counts = materialize(
        rated_scores(Archive(spark, data_dir), "train")
        .groupBy("compound")
        .agg(count("*").alias("n"), count_if(col("polarity") == 1).alias("n_positive"))
    )
    isotonic = IsotonicRegression(
        featuresCol="compound", weightCol="n", predictionCol="p_positive"
    )
    model = isotonic.fit(score_counts.withColumn("label", col("n_positive") / col("n")))
    model.save(next_version(spark, output or work_folder(spark, "calibration")))
    compound_e4 = valence.to_fixed_point(col("compound")).alias("compound_e4")
    return model.transform(score_counts).select(
        compound_e4, "n", "n_positive", "p_positive"
    )


def with_calibration(scored: DataFrame, model_dir: str) -> DataFrame:
    """Add ``p_positive`` using the latest model in ``model_dir``; null if ``compound`` is null."""
    has_score = col("compound").isNotNull()
    model_path = (
        latest_version(scored.sparkSession, model_dir, MODEL_MARKER) or model_dir
    )
    model = IsotonicRegressionModel.load(model_path).setFeaturesCol("_level")
    predicted = model.transform(
        scored.withColumn("_level", coalesce("compound", lit(0.0)))
    )
    return predicted.withColumn("p_positive", when(has_score, col("p_positive"))).drop(
        "_level"
    )
