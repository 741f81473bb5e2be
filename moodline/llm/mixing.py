"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents. A document's virtual finish time is its queue's
cumulative word count, including that document, divided by the queue's weight. Sorting by finish
time keeps the sources in their target proportions throughout the mix.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from moodline.llm.frames import (
    doc_id,
    row_key,
    running_total,
    stage_with_row_ids,
    text_or_empty,
)
from moodline.llm.words import count_words
from moodline.operators.tuning import (
    fits_broadcast,
    join_salted,
    join_lookup,
    unique_column_name,
)
from moodline.session import parallelism, stage

Weights = Mapping[str | None, float] | Sequence[float]

# About 100 MB of text.
_WORDS_PER_RANGE = 16_000_000


@dataclass(frozen=True)
class MixPlan:
    """The selection and order of documents in a training mix.

    ``queued`` has one row per document, with its source's ``source_size`` and ``target``. ``order``
    has one row per occurrence in the mix, where ``position`` is the inclusive running word count.
    """

    queued: DataFrame
    order: DataFrame

    def report(self) -> DataFrame:
        """Return each document's size, source, source target and number of words ``taken``."""
        sampled_words = self.order.groupBy("row_no").agg(F.sum("size").alias("taken"))
        return self.queued.join(sampled_words, "row_no", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "queue.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the planned documents in mix order, one row per occurrence, with all columns."""
        key_col = unique_column_name(docs, "row_key")
        position_col = unique_column_name(docs, "position")
        keyed = docs.withColumn(key_col, row_key(docs))
        n_duplicate_keys, max_duplicate_words = (
            self.queued.groupBy("row_key")
            .agg(count("*").alias("n_rows"), F.sum("size").alias("n_words"))
            .filter("n_rows > 1")
            .agg(count("*"), zeroifnull(F.max("n_words")))
            .first()
        )
        # Duplicate rows share a join key, so deduplicate them to avoid join fan-out.
        if n_duplicate_keys:
            keyed = keyed.dropDuplicates([key_col])
        samples = stage(
            self.order.select("row_key", "position").toDF(key_col, position_col)
        )
        n_samples, n_words = samples.agg(
            count("*"), zeroifnull(F.max(position_col))
        ).first()
        if max_duplicate_words > _WORDS_PER_RANGE:
            joined = join_salted(samples, keyed, key_col, spread_by=position_col)
        else:
            joined = keyed.join(
                broadcast(samples) if fits_broadcast(n_samples) else samples, key_col
            )

        # Positions are word offsets, so they give balanced partitions without a sampling pass.
        n_partitions = max(parallelism(docs.sparkSession), n_words // _WORDS_PER_RANGE)
        partition_id = (col(position_col) / (n_words + 1) * n_partitions).cast("int")
        partitioned = joined.repartitionById(n_partitions, partition_id)
        return partitioned.sortWithinPartitions(position_col).drop(
            key_col, position_col
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, using documents up to ``max_epochs``.

    ``weights`` maps each ``source`` to its weight; unlisted sources are excluded. A sequence of
    weights is instead assigned round-robin to the sources in code point order, nulls last.
    A source's target is capped at ``max_epochs`` times its size, and the excess is redistributed.
    Documents are never split and the budget is never exceeded, so a source misses its target by
    about one document.

    A null source is treated as a separate source. Null or empty texts have size 0 and are not
    sampled. Long texts are counted in full. Duplicate rows and rows with a null id are queued
    individually. Ties are broken by content, so the result is deterministic regardless of input
    partitioning. Other columns are unchanged, and empty input produces an empty mix.
    """
    doc_sizes = stage_with_row_ids(
        docs.select(
            doc_id(),
            row_key(docs).alias("row_key"),
            struct(col("source").cast("string").alias("source")).alias("queue"),
            count_words(text_or_empty()).alias("size"),
        )
    )
    sources = stage(doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _with_targets(stage(_with_weights(sources, weights)), budget, max_epochs)

    shuffle_order = [xxhash64(lit(seed), "doc_id"), "row_key", "row_no"]
    cumulative = stage(
        running_total(doc_sizes, "served", col("size"), shuffle_order, by=["queue"])
    )
    queued = join_lookup(cumulative, targets, "queue", spread_by="row_no")

    # Schedule one extra epoch beyond each source's target so the budget can be filled.
    n_epochs = least(ceil(col("target") / col("source_size")) + 1, lit(max_epochs))
    finish_time = (col("epoch") * col("source_size") + col("served")) / col("target")
    samples = (
        queued.filter((col("size") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        .select(
            "doc_id",
            "row_no",
            "row_key",
            "served",
            "size",
            "epoch",
            finish_time.alias("finish"),
        )
    )
    order = running_total(
        samples, "position", col("size"), ["finish", "row_key", "served"]
    )
    return MixPlan(queued, order.filter(col("position") <= budget))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = weights.values() if isinstance(weights, Mapping) else weights
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("Weights must be given, finite and not negative.")
    if isinstance(weights, Mapping):
        rows = [((source,), float(weight)) for source, weight in weights.items()]
        schema = "queue struct<source: string>, weight double"
        source_weights = sources.sparkSession.createDataFrame(rows, schema)
        return sources.join(source_weights, "queue", "left").fillna({"weight": 0.0})
    ranked = running_total(
        sources, "rank", lit(1), [col("queue.source").asc_nulls_last()]
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn("weight", lit(list(map(float, weights)))[weight_index])


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight (water-filling), capping each source at ``max_epochs``."""
    max_words = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            zeroifnull(F.sum(when(is_capped, max_words))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            target = least(max_words, weight * words_per_weight).alias("target")
            return sources.select("queue", "source_size", target)
        words_per_weight = (budget - capped_words) / uncapped_weight
