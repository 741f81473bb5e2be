"""Sentiment classifier trained on rated posts, as an alternative to lexicon-based scoring.

The model is naive Bayes over hashed unigrams and bigrams. It trains in a single pass and has a
fixed size regardless of the number of posts or the vocabulary size. Features and smoothing are
selected on a validation split of the training posts.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.text import strip_links_and_mentions
from moodline.functions.valence import rescale
from moodline.learning.ratings import MODEL_MARKER, load_rated_posts, load_ratings
from moodline.operators.matching import filter_scorable_posts
from moodline.operators.windows import hour_start
from moodline.session import materialize, work_folder
from moodline.sources.archive import Archive
from moodline.sources.tables import KeyedTable, latest_version, next_version
from moodline.streaming.runner import RunConfig

logger = logging.getLogger(__name__)

POLARITIES = (-1, 0, 1)

_N_FEATURES = 2**17

# One in N training posts is held out as a validation set for model selection.
_VALIDATION_SHARE = 5

# Matches words, hashtags and symbol sequences, including emoticons and emoji.
_TOKEN = r"#?[\p{L}\p{Nd}_']+|[\p{P}\p{S}]+"

# Matches a negator and up to two following words, which become separate negated features.
_NEGATORS = "no|not|never|nor|neither|nowhere|hardly|without"
_NEGATED_WORDS = rf"(?:\b(?:{_NEGATORS})|n't)\s+(\S+)(?:\s+(\S+))?"


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters: the n-gram feature columns and the additive smoothing value."""

    grams: tuple[str, ...]
    smoothing: float


CANDIDATE_CONFIGS = (
    ModelConfig(("_words",), 1.0),
    ModelConfig(("_marked",), 1.0),
    ModelConfig(("_marked",), 0.1),
    ModelConfig(("_marked", "_pairs"), 0.1),
)


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add columns for unigrams, negation-marked unigrams and negation-marked bigrams."""
    cleaned = lower(strip_links_and_mentions(coalesce("text", lit(""))))
    variants = {
        "_words": cleaned,
        "_marked": regexp_replace(cleaned, _NEGATED_WORDS, " not_$1 not_$2"),
    }
    token_cols = {
        name: regexp_extract_all(text, lit(_TOKEN), 0)
        for name, text in variants.items()
    }
    return NGram(n=2, inputCol="_marked", outputCol="_pairs").transform(
        df.withColumns(token_cols)
    )


def fit_classifier(rated_posts: DataFrame, config: ModelConfig) -> PipelineModel:
    """Fit a pipeline that predicts ``polarity`` from ``text`` using the given config."""
    # Spark only indexes classes seen in the training data, so add one empty text per class.
    placeholders = rated_posts.sparkSession.range(1).select(
        lit("").alias("text"), explode(lit(list(POLARITIES))).alias("polarity")
    )
    examples = rated_posts.select("text", "polarity").filter(
        col("polarity").isin(*POLARITIES)
    )
    train_df = examples.unionByName(placeholders).withColumn(
        "label", col("polarity") + 1
    )
    feature_sql = f"SELECT *, concat({', '.join(config.grams)}) AS _grams FROM __THIS__"
    stages = [
        SQLTransformer(statement=feature_sql),
        HashingTF(
            numFeatures=_N_FEATURES,
            binary=True,
            inputCol="_grams",
            outputCol="features",
        ),
        NaiveBayes(smoothing=config.smoothing),
    ]
    return Pipeline(stages=stages).fit(_with_ngrams(train_df))


def select_best_config(
    rated_posts: DataFrame, configs: Sequence[ModelConfig] = CANDIDATE_CONFIGS
) -> ModelConfig:
    """Return the most accurate config on a hash-based validation split. Ties go to the last one."""
    is_validation = pmod(xxhash64("post_id"), lit(_VALIDATION_SHARE)) == 0

    def count_correct(config: ModelConfig) -> int:
        model = fit_classifier(rated_posts.filter(~is_validation), config)
        return (
            predict(rated_posts.filter(is_validation), model)
            .filter("predicted = polarity")
            .count()
        )

    return max(reversed(configs), key=count_correct)


def fit(rated_posts: DataFrame) -> PipelineModel:
    """Select the best config using only the given posts, then refit on all of them."""
    rated_posts = materialize(rated_posts)
    return fit_classifier(rated_posts, select_best_config(rated_posts))


def load_model(spark: SparkSession, output_dir: str) -> PipelineModel | None:
    """Load the latest fully written model in ``output_dir``, or return None if there is none."""
    version_dir = latest_version(spark, output_dir, f"model/stages/2_*/{MODEL_MARKER}")
    return PipelineModel.load(f"{version_dir}/model") if version_dir else None


def predict(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add columns for the ``predicted`` polarity of ``text`` and the model's ``confidence``."""
    return model.transform(_with_ngrams(df)).select(
        *df.columns,
        (col("prediction") - 1).cast("int").alias("predicted"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def train_polarity_classifier(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a classifier on the training fold, save it and return test fold predictions.

    The ``model`` and its test ``accuracy`` are written to a new version directory under
    ``output``. The accuracy is also logged.
    """
    archive = Archive(spark, data_dir)
    version_dir = next_version(spark, output or work_folder(spark, "classifier"))
    model = fit(load_rated_posts(archive, "train"))
    model.save(f"{version_dir}/model")
    scored_df = predict(load_rated_posts(archive, "test"), model)
    predictions = materialize(
        scored_df.select("post_id", "polarity", "predicted", "confidence")
    )

    is_correct = (col("predicted") == col("polarity")).cast("int")
    metrics = predictions.agg(count("*").alias("n"), avg(is_correct).alias("accuracy"))
    metrics.write.json(f"{version_dir}/accuracy")
    logger.info(
        "On %s held-out posts the classifier's accuracy is %s.", *metrics.first()
    )
    return predictions


def agreement_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the hourly table of total sentiment and post, rated and correct prediction counts."""
    schema = (
        "hour_start timestamp, n bigint, total double, n_rated bigint, n_right bigint"
    )
    aggregations = dict.fromkeys(["n", "total", "n_rated", "n_right"], F.sum)
    return KeyedTable(
        spark, f"{run.folder}/hours", schema, ["hour_start"], aggregations
    )


def start_learned_monitor(
    posts: DataFrame, model: PipelineModel, test_ratings: DataFrame, run: RunConfig
) -> StreamingQuery:
    """Score a stream with a fitted model and upsert hourly metrics into :func:`agreement_table`."""
    table = agreement_table(posts.sparkSession, run)
    n = col("n")
    polarity = col("polarity")
    predicted = col("predicted")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_metrics = (
            batch.groupBy("post_id", hour_start(), predicted)
            .agg(count("*").alias("n"))
            .join(test_ratings, "post_id", "left")
            .groupBy("hour_start")
            .agg(
                F.sum(n).alias("n"),
                F.sum(n * rescale(predicted)).alias("total"),
                F.sum(when(polarity.isNotNull(), n).otherwise(0)).alias("n_rated"),
                F.sum(when(polarity == predicted, n).otherwise(0)).alias("n_right"),
            )
        )
        table.upsert(hourly_metrics, batch_id)

    predictions = predict(filter_scorable_posts(posts, "ts"), model).select(
        "post_id", "ts", predicted
    )
    return run.for_each_batch(predictions, upsert_batch)


def stream_learned_sentiment(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the monitor with a trained classifier and report hourly agreement with human ratings.

    The first run fits the model and saves it next to the checkpoint. Resumed runs reuse that
    model even if new ratings have arrived.
    """
    archive = Archive(spark, data_dir)
    run = RunConfig.to_end(spark, output)
    if not (model := load_model(spark, run.folder)):
        fit(load_rated_posts(archive, "train")).save(
            f"{next_version(spark, run.folder)}/model"
        )
        model = load_model(spark, run.folder)
    posts = archive.stream("posts")
    test_ratings = load_ratings(archive, "test")
    start_learned_monitor(posts, model, test_ratings, run).awaitTermination()
    mean = (col("total") / col("n")).alias("avg_sentiment")
    return (
        agreement_table(spark, run)
        .read()
        .select("hour_start", "n", mean, "n_rated", "n_right")
    )
