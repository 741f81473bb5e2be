"""Score texts with a class-based bigram model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class). Transitions are smoothed
towards the class priors, and emissions use absolute discounting. Out-of-vocabulary (OOV) words have
their own class, whose Good-Turing mass is split as if there were as many unseen words as seen ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    log10,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from moodline.llm.frames import doc_id, salted_join, stage_with_row_ids, text_or_empty
from moodline.llm.word_classes import WordClasses, cluster_words, count_pairs, is_common
from moodline.llm.words import (
    Words,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    slice_bounds,
    slice_batches,
    sum_counts,
)
from moodline.session import stage

DISCOUNT = 0.5

# Weight of the class priors when smoothing each class's transitions, as a bigram pseudo-count.
PRIOR_PAIRS = 100.0

_ENCODED_SCHEMA = """
    classes binary, n_known long, log_counts double, log_discounted double,
    rare array<struct<position: int, word: binary>>"""


def encode(
    docs: DataFrame,
    vocabulary: WordClasses,
    carry: Sequence[str | Column] = (),
    broadcast_words: int = 400_000,
) -> DataFrame:
    """Encode and stage each text as ``classes`` (one byte per word), with summed log word counts.

    Up to ``broadcast_words`` common words are broadcast for a map-side lookup, which keeps hot keys
    out of the shuffle. All other words are joined, so the limit does not affect results. The join
    is salted to handle skew from words that are common only in these texts or too long to broadcast.
    """
    should_broadcast = is_common(vocabulary.words_by_count, broadcast_words)
    lookup = docs.sparkSession.sparkContext.broadcast(
        vocabulary.table.filter(should_broadcast).toArrow()
    )
    oov_class = vocabulary.n_classes

    def encode_common_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_words = lookup.value["word"].combine_chunks()
        counts = lookup.value["count"].to_numpy()
        classes = np.append(lookup.value["word_class"], oov_class).astype(np.uint8)
        log_counts = [
            np.append(np.log10(counts + shift), 0.0) for shift in (1, -DISCOUNT)
        ]
        for batch in slice_batches(batches):
            words = Words.of(batch["text"], lower=True)
            word_ids = words.places_in(common_words)
            offsets = lengths_to_offsets(words.total())
            rare_indices = np.flatnonzero(word_ids == len(common_words))
            positions = (rare_indices - offsets[words.text_of[rare_indices]]).astype(
                np.int32
            )
            rare_words = pa.StructArray.from_arrays(
                [positions, words.distinct.take(words.codes[rare_indices])],
                ["position", "word"],
            )
            rare_offsets = np.searchsorted(rare_indices, offsets)
            columns = {
                "carried": batch["carried"],
                "classes": unflatten_bytes(classes[word_ids], offsets),
                "n_known": np.diff(offsets - rare_offsets),
                "log_counts": words.total(log_counts[0][word_ids]),
                "log_discounted": words.total(log_counts[1][word_ids]),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets.astype(np.int32), rare_words
                ),
            }
            yield pa.record_batch(columns)

    texts = docs.select(
        struct(doc_id(), *carry).alias("carried"), text_or_empty().alias("text")
    )
    schema = StructType([texts.schema["carried"], *StructType.fromDDL(_ENCODED_SCHEMA)])
    partially_encoded = stage_with_row_ids(
        texts.mapInArrow(encode_common_words, schema)
    )

    def fixed_point_sum(value: Column) -> Column:
        return F.sum(F.round(value * 2**30).cast("long")) / 2**30

    packed_position_class = col("position").cast("long") * 256 + col("word_class")
    unresolved_words = partially_encoded.select("row_no", inline("rare"))
    rare_matches = (
        salted_join(
            unresolved_words, vocabulary.table.filter(~should_broadcast), "word"
        )
        .groupBy("row_no")
        .agg(
            collect_list(packed_position_class).alias("late"),
            fixed_point_sum(log10(col("count") + 1)).alias("late_counts"),
            fixed_point_sum(log10(col("count") - DISCOUNT)).alias("late_discounted"),
        )
    )
    rare_classes = coalesce("late", array())
    encoded = partially_encoded.join(rare_matches, "row_no", "left").select(
        "carried",
        arrow_udf(_fill_rare_classes, "binary")("classes", rare_classes).alias(
            "classes"
        ),
        (col("n_known") + size(rare_classes)).alias("n_known"),
        (col("log_counts") + zeroifnull("late_counts")).alias("log_counts"),
        (col("log_discounted") + zeroifnull("late_discounted")).alias("log_discounted"),
    )
    return stage(encoded)


def _fill_rare_classes(classes: pa.Array, late: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(classes)
    positions, class_ids = np.divmod(late.flatten().to_numpy(), 256)
    filled = data.copy()
    filled[offsets[late.value_parent_indices().to_numpy()] + positions] = class_ids
    return unflatten_bytes(filled, offsets)


@dataclass(frozen=True)
class ClassModel:
    """A class-based bigram model: a vocabulary and its class transition counts from training."""

    vocabulary: WordClasses
    transitions: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, n_classes: int = 64) -> ClassModel:
        """Fit word classes, emissions and transitions on all documents."""
        vocabulary = cluster_words(docs, n_classes)
        return cls.from_encoded(vocabulary, encode(docs, vocabulary))

    @classmethod
    def from_encoded(cls, vocabulary: WordClasses, train_docs: DataFrame) -> ClassModel:
        """Count transitions in the vocabulary's training texts, as returned by :func:`encode`."""
        n_states = vocabulary.n_classes + 2

        def count_transitions(batch: pa.RecordBatch) -> np.ndarray:
            classes, offsets = flatten_bytes(batch["text"])
            return count_pairs(classes, np.diff(offsets), n_states)

        counts = sum_counts(
            train_docs.select(col("classes").alias("text")),
            count_transitions,
            n_states**2,
        )
        return cls(vocabulary, counts.reshape(n_states, n_states))

    def transition_probabilities(self) -> np.ndarray:
        """Return P(column | row) over the word classes, the OOV class and the text boundary."""
        oov_class = self.vocabulary.n_classes
        class_counts = self.transitions.sum(axis=0)
        priors = (
            class_counts / class_counts.sum()
            if class_counts.any()
            else np.eye(len(class_counts))[-1]
        )
        oov_prob = (self.vocabulary.words_by_count.get(1, 0) + 1) / (
            class_counts.sum() + 2
        )
        smoothed = self.transitions + PRIOR_PAIRS * priors
        probabilities = (1 - oov_prob) * smoothed / smoothed.sum(axis=1, keepdims=True)
        probabilities[:, oov_class] = oov_prob
        return probabilities

    def score(self, docs: DataFrame) -> DataFrame:
        """Score any documents, returning the :func:`score_corpus` columns except ``held_out``."""
        return self.score_encoded(encode(docs, self.vocabulary))

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Like :meth:`score`, but for the output of :func:`encode`."""
        n_texts = int(self.transitions[-1].sum())
        n_tokens = int(self.transitions.sum())
        n_types = sum(self.vocabulary.words_by_count.values()) + (n_texts > 0)

        # Each class's emissions are normalized by the sum of its discounted counts.
        normalizers = np.append(np.ones(self.vocabulary.n_classes), [n_types + 1, 1])
        class_totals = self.vocabulary.table.groupBy("word_class").agg(
            F.sum(col("count") - DISCOUNT)
        )
        for word_class, total in class_totals.collect():
            normalizers[word_class] = total
        # Empty classes have zero probability, but no text reaches them, so log(0) is harmless.
        with np.errstate(divide="ignore"):
            transition_scores = np.log10(self.transition_probabilities() / normalizers)

        @arrow_udf("double")
        def score_transitions(classes: pa.Array) -> pa.Array:
            scores = [
                _sum_transition_scores(classes[a:b], transition_scores)
                for a, b in slice_bounds(classes)
            ]
            return pa.array(np.concatenate(scores))

        length = F.length("classes").cast("long") + 1
        return encoded.select(
            "carried.*",
            length.alias("n_tokens"),
            (col("n_known") + int(n_texts > 0)).alias("n_known"),
            lit(n_tokens).cast("long").alias("train_tokens"),
            (
                col("log_counts")
                + math.log10(n_texts + 1)
                - length * math.log10(n_tokens + n_types + 1)
            ).alias("base_score"),
            (score_transitions("classes") + col("log_discounted")).alias("score"),
        ).withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _sum_transition_scores(classes: pa.Array, scores: np.ndarray) -> np.ndarray:
    data, offsets = flatten_bytes(classes)
    states = np.insert(data, offsets, len(scores) - 1)
    return np.add.reduceat(
        scores[states[:-1], states[1:]], offsets[:-1] + np.arange(len(classes))
    )


def score_corpus(docs: DataFrame, held_out: Column, n_classes: int = 64) -> DataFrame:
    """Train a model on the documents that are not ``held_out``, then score every document.

    A text's tokens are its words, with A-Z lowercased, plus one end-of-text token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    the log10 probabilities ``base_score`` (add-one unigrams) and ``score`` (this model), and
    ``perplexity``.

    Null or empty text has only the end-of-text token. Long texts are not truncated and rows are
    not deduplicated. A null ``held_out`` is treated as true. Clustering ties are broken by word
    byte order and lowest class id. With no training data, every word is OOV. Other columns are
    ignored, and empty input returns no rows.
    """
    held_out = coalesce(held_out, lit(True))
    vocabulary = cluster_words(docs.filter(~held_out), n_classes)
    encoded = encode(docs, vocabulary, carry=[held_out.alias("held_out")])
    model = ClassModel.from_encoded(
        vocabulary, encoded.filter(~col("carried.held_out"))
    )
    return model.score_encoded(encoded)
