"""Assign a class to every word in a corpus using exchange clustering.

The most frequent (core) words define the classes: Spark counts their bigrams over all texts, and
the exchange algorithm runs on that fixed-size matrix until it converges. All other words, however
rare, are then assigned in one parallel exchange step, using the classes of all their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from moodline.llm import exchange
from moodline.llm.frames import limit_arrow_batch_size, text_or_empty
from moodline.llm.words import (
    Words,
    unflatten_bytes,
    flatten_bytes,
    slice_batches,
    sum_counts,
)
from moodline.session import stage

MAX_CLASSES = 254

# Longer words are never broadcast, so limiting the word count also bounds the broadcast size.
_COMMON_WORD_BYTES = 64

_NEIGHBOUR_COUNT = np.dtype([("neighbour", "<u2"), ("n", "<u4")])

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class WordClasses:
    """A staged (word, count, word_class) table and a histogram of word frequencies."""

    table: DataFrame
    words_by_count: Mapping[int, int]
    n_classes: int


def is_common(words_by_count: Mapping[int, int], max_words: int) -> Column:
    """Build a predicate on (word, count) selecting the most frequent words, up to ``max_words``."""
    n_words, cutoff_count = 0, 0
    for count in sorted(words_by_count, reverse=True):
        n_words += words_by_count[count]
        if n_words > max_words:
            cutoff_count = count
            break
    return (col("count") > cutoff_count) & (octet_length("word") <= _COMMON_WORD_BYTES)


def neighbours(
    states: np.ndarray, text_indices: np.ndarray, edge: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next state for each word, using ``edge`` at text boundaries."""
    prev_states, next_states = np.full((2, len(states)), edge)
    same_text = text_indices[1:] == text_indices[:-1]
    np.copyto(prev_states[1:], states[:-1], where=same_text)
    np.copyto(next_states[:-1], states[1:], where=same_text)
    return prev_states, next_states


def count_pairs(states: np.ndarray, lengths: np.ndarray, n_states: int) -> np.ndarray:
    """Return the flattened matrix of state bigram counts for texts of the given lengths."""
    padded = np.insert(
        states.astype(np.int64), np.append(0, np.cumsum(lengths)), n_states - 1
    )
    return np.bincount(padded[:-1] * n_states + padded[1:], minlength=n_states**2)


def cluster_words(
    docs: DataFrame, n_classes: int = 64, core_words: int = 2000
) -> WordClasses:
    """Count and cluster the words in the documents after ASCII lowercasing.

    At most ``core_words`` words are clustered iteratively; the rest get a single exchange step.
    """
    if not 1 <= n_classes <= MAX_CLASSES:
        raise ValueError(f"There must be between 1 and {MAX_CLASSES} classes.")
    limit_arrow_batch_size(docs)
    texts = docs.select(text_or_empty().alias("text"))
    word_counts = texts.mapInArrow(_count_words, "word binary, count long")
    word_counts = stage(word_counts.groupBy("word").agg(F.sum("count").alias("count")))
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct word counts.
    words_by_count = dict(word_counts.groupBy("count").agg(F.count("*")).collect())

    core_table = word_counts.filter(is_common(words_by_count, core_words)).toArrow()
    core_table = core_table.sort_by([("count", "descending"), ("word", "ascending")])
    core_vocab = core_table["word"].combine_chunks()
    bigrams = _count_core_pairs(texts, core_vocab)
    states = exchange.run_exchange_clustering(bigrams, n_classes)
    gains = exchange.gains_per_neighbour(
        exchange.class_transitions(bigrams, states, n_classes)
    )

    # Each word has at most one row per batch slice, so even frequent words are not hot keys.
    non_core_classes = (
        texts.mapInArrow(
            lambda batches: _count_neighbours(batches, core_vocab, states),
            "word binary, counts binary",
        )
        .repartition("word")
        .sortWithinPartitions(xxhash64("word"), "word")
        .mapInArrow(
            lambda batches: _choose_classes(batches, gains),
            "word binary, count long, word_class long",
        )
    )
    core_table = core_table.append_column("word_class", pa.array(states[:-2]))
    table = non_core_classes.union(
        docs.sparkSession.createDataFrame(core_table, non_core_classes.schema)
    )
    return WordClasses(stage(table), words_by_count, n_classes)


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"], lower=True)
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )


def _count_core_pairs(texts: DataFrame, core_vocab: pa.Array) -> np.ndarray:
    n_states = len(core_vocab) + 2

    def count_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        words = Words.of(batch["text"], lower=True)
        return count_pairs(words.places_in(core_vocab), words.total(), n_states)

    return sum_counts(texts, count_bigrams, n_states**2).reshape(n_states, n_states)


def _count_neighbours(
    batches: Batches, core_vocab: pa.Array, states: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n_states = states[-1] + 1
    for batch in slice_batches(batches):
        words = Words.of(batch["text"], lower=True)
        vocab_indices = words.places_in(core_vocab)
        prev_states, next_states = neighbours(
            states[vocab_indices], words.text_of, edge=n_states - 1
        )
        is_non_core = vocab_indices == len(core_vocab)
        row_offsets = words.codes[is_non_core].astype(np.int64) * (2 * n_states)
        cells = np.append(
            row_offsets + prev_states[is_non_core],
            row_offsets + n_states + next_states[is_non_core],
        )
        cells, n = np.unique(cells, return_counts=True)
        codes, neighbour = np.divmod(cells, 2 * n_states)

        counts = np.rec.fromarrays([neighbour, n], dtype=_NEIGHBOUR_COUNT)
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        packed_counts = unflatten_bytes(
            counts, np.append(starts, len(codes)) * _NEIGHBOUR_COUNT.itemsize
        )
        yield pa.record_batch(
            {"word": words.distinct.take(codes[starts]), "counts": packed_counts}
        )


def _choose_classes(batches: Batches, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for words, counts in _sum_runs(batches, len(gains)):
        best_classes = np.argmax(np.round(counts @ gains, 6), axis=1)
        word_counts = counts.sum(axis=1).astype(np.int64) // 2
        yield pa.record_batch(
            {"word": words, "count": word_counts, "word_class": best_classes}
        )


def _sum_runs(batches: Batches, width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum neighbour counts per word. A word's rows must be contiguous but may span batches."""
    pending_word = pending_counts = None
    for batch in filter(len, batches):
        runs = pc.run_end_encode(batch["word"])
        data, offsets = flatten_bytes(batch["counts"])
        entries = data.view(_NEIGHBOUR_COUNT)
        lengths = (
            np.diff(offsets[runs.run_ends.to_numpy()], prepend=0) // entries.itemsize
        )
        cells = (
            np.repeat(np.arange(len(lengths)) * width, lengths) + entries["neighbour"]
        )
        counts = np.bincount(cells, entries["n"], len(lengths) * width).reshape(
            -1, width
        )
        if runs.values[:1] == pending_word:
            counts[:1] += pending_counts
        elif pending_word is not None:
            yield pending_word, pending_counts
        yield runs.values[:-1], counts[:-1]
        pending_word = runs.values[-1:]
        pending_counts = counts[-1:]
    if pending_word is not None:
        yield pending_word, pending_counts
