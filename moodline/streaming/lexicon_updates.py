"""Streaming sentiment scoring against a lexicon that changes over time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by
from pyspark.sql.streaming import StreamingQuery

from moodline.operators import lexicon as lexicons
from moodline.operators.copies import deduplicate_posts
from moodline.operators.matching import filter_scorable_posts
from moodline.operators.scoring import Scorer
from moodline.session import cached, materialize
from moodline.sources.archive import Archive
from moodline.sources.tables import KeyedTable
from moodline.streaming.runner import RunConfig


def scores_as_of_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of each post's first score and the time of the last lexicon edit applied."""
    schema = (
        "post_id bigint, lexicon_as_of timestamp, compound double, sentiment double"
    )
    columns = ["lexicon_as_of", "compound", "sentiment"]
    merge_aggs = dict.fromkeys(columns, lambda name: min_by(name, "_batch"))
    return KeyedTable(spark, f"{run.folder}/scores", schema, ["post_id"], merge_aggs)


def start_scoring_as_of(
    posts: DataFrame,
    lexicon: DataFrame,
    rule_words: DataFrame,
    read_edits: Callable[[], DataFrame],
    run: RunConfig,
) -> StreamingQuery:
    """Score each post with the lexicon as of its arrival time, reloading the edits every batch."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        edits = materialize(read_edits())
        scorer = Scorer(
            lexicons.build_valence_history(lexicon, edits),
            rule_words,
            as_of="received_at",
        )
        with cached(deduplicate_posts(scorer.score(batch), "received_at")) as scored:
            versioned_scores = lexicons.with_last_edit(scored, edits, "received_at")
            scores_as_of_table(batch.sparkSession, run).upsert(
                versioned_scores, batch_id
            )

    return run.for_each_batch(
        filter_scorable_posts(posts).select("post_id", "received_at", "text"),
        process_batch,
    )


def stream_lexicon_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score streaming posts, each with the lexicon version in effect when it arrived."""
    archive = Archive(spark, data_dir)
    run = RunConfig.to_end(spark, output)
    word_tables = archive.table("lexicon"), archive.table("rule_words")
    start_scoring_as_of(
        archive.stream("posts"),
        *word_tables,
        lambda: archive.table("lexicon_edits"),
        run,
    ).awaitTermination()
    return scores_as_of_table(spark, run).read()
