"""Quality rules applied as a short-circuit cascade, ordered by rejections per second of compute.

Rule order affects only the cost and the reported rejection reason, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    split,
    struct,
    transform,
    when,
)

from moodline.llm.frames import limit_arrow_batch_size, text_or_empty
from moodline.llm.words import WORD_PATTERN, Words, count_words, slice_bounds
from moodline.operators.tuning import unique_column_name, with_column_once
from moodline.session import stage


@dataclass(frozen=True)
class Measure:
    """A named count computed from a text column. Null text short-circuits to null."""

    name: str
    of: Callable[[Column], Column]


@dataclass(frozen=True)
class Rule:
    """A predicate over measure columns that is true when a document should be rejected."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., Column]

    def verdict(self, column_names: Mapping[str, str] | None = None) -> Column:
        """Build the rejection predicate. Columns use measure names unless mapped in ``column_names``."""
        names = (
            (column_names or {}).get(measure.name, measure.name)
            for measure in self.measures
        )
        return self.rejects(*map(col, names))


def _regex_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


def _count_word_chars(text: Column) -> Column:
    for whitespace in " \t\n\v\f\r":
        text = replace(text, lit(whitespace))
    return length(text)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_chars(lines: Column) -> Column:
    return length(array_join(lines, ""))


def _duplicate_line_counter(
    size_fn: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    return lambda text: transform(
        array(_non_blank_lines(text)),
        lambda lines: size_fn(lines) - size_fn(array_distinct(lines)),
    )[0]


def _count_repeated_words(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    starts = words.window_starts(3)
    # Extend the n-grams one word at a time and dictionary-encode them, so keys fit in 64 bits.
    ngram_ids = words.text_of[starts]
    for offset in range(3):
        keys = (
            ngram_ids.astype(np.int64) * len(words.distinct)
            + words.codes[starts + offset]
        )
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(words.codes))
    covered[starts[:, None] + np.arange(3)] = 1
    return words.total(covered).astype(np.int64)


def _repeated_word_count(text: Column) -> Column:
    @arrow_udf("long")
    def repeat_words(texts: pa.Array) -> pa.Array:
        filled = texts.fill_null("")
        counts = [
            _count_repeated_words(filled[start:stop])
            for start, stop in slice_bounds(filled, 256 * 1024)
        ]
        return pa.array(np.concatenate(counts), mask=np.asarray(texts.is_null()))

    return repeat_words(text)


N_WORDS = Measure("n_words", count_words)
WORD_CHARS = Measure("word_chars", _count_word_chars)
N_SYMBOLS = Measure("n_symbols", _regex_counter(r"[#*$%&|<>]"))
N_CAPITALS = Measure("n_capitals", _regex_counter(r"\p{Lu}"))
N_LETTERLESS = Measure(
    "n_letterless_words", _regex_counter(r"[^\s\p{L}](?<!\S\S)[^\s\p{L}]*+(?!\S)")
)
# Line and character counts of non-blank lines that duplicate an earlier line.
N_DUP_LINES = Measure("n_dup_lines", _duplicate_line_counter(array_size))
DUP_LINE_CHARS = Measure("dup_line_chars", _duplicate_line_counter(_count_chars))
# Number of words covered by a trigram that occurs more than once in the text.
N_REPEAT_WORDS = Measure("n_repeat_words", _repeated_word_count)

TOO_SHORT = Rule("too_short", (N_WORDS,), lambda n_words: n_words < 50)
REPETITIVE = Rule(
    "repetitive", (N_REPEAT_WORDS, N_WORDS), lambda n, n_words: 2 * n > n_words
)

# Thresholds modelled on the MassiveText filters (Rae et al., 2021).
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", (N_SYMBOLS, N_WORDS), lambda n, n_words: 10 * n > n_words),
    Rule("few_letters", (N_LETTERLESS, N_WORDS), lambda n, n_words: 5 * n > n_words),
    Rule(
        "word_length",
        (WORD_CHARS, N_WORDS),
        lambda n, n_words: ~n.between(3 * n_words, 10 * n_words),
    ),
    Rule("shouting", (N_CAPITALS, WORD_CHARS), lambda n, n_chars: 10 * n > 3 * n_chars),
    Rule(
        "repeated_lines",
        (DUP_LINE_CHARS, WORD_CHARS),
        lambda n, n_chars: 10 * n > 3 * n_chars,
    ),
)

# Timings below this are indistinguishable from job startup noise.
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class Profile:
    """Sample statistics: seconds per measure, and document counts per set of failed rules."""

    seconds: Mapping[str, float]
    failures: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[Rule], known: Sequence[Measure] = ()) -> list[Rule]:
        """Order rules greedily by rejections per unit cost among documents that pass earlier rules.

        A measure adds no cost if it is in ``known`` or was computed for an earlier rule.
        """
        remaining, ordered = list(rules), []
        computed, passing_counts = {measure.name for measure in known}, dict(
            self.failures
        )

        def score_rule(rule: Rule) -> tuple[float, float]:
            n_rejected = sum(
                n for failed, n in passing_counts.items() if rule.name in failed
            )
            uncomputed = {measure.name for measure in rule.measures} - computed
            cost = _MIN_SECONDS + sum(self.seconds[name] for name in uncomputed)
            return n_rejected / cost, -cost

        while remaining:
            best = max(remaining, key=score_rule)
            remaining.remove(best)
            ordered.append(best)
            computed.update(measure.name for measure in best.measures)
            passing_counts = {
                failed: n
                for failed, n in passing_counts.items()
                if best.name not in failed
            }
        return ordered


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> Profile:
    """Time each measure and evaluate each rule on a random sample of about ``sample_size`` texts."""
    fraction = min(sample_size / max(docs.count(), 1), 1.0)
    texts = docs.select(text_or_empty().alias("text")).sample(fraction, seed=0)
    sample = stage(texts.repartition(1))
    measures = {m.name: m.of(col("text")) for rule in rules for m in rule.measures}

    failed_rules = [when(rule.verdict(), rule.name) for rule in rules]
    outcomes = (
        sample.withColumns(measures)
        .groupBy(array_compact(array(*failed_rules)))
        .count()
    )
    failures = {frozenset(names): n for names, n in outcomes.collect()}

    def time_expression(expr: Column) -> float:
        start_time = time.perf_counter()
        sample.select(expr).write.format("noop").mode("append").save()
        return time.perf_counter() - start_time

    scan_seconds = time_expression(octet_length("text"))
    costs = {
        name: max(time_expression(expr) - scan_seconds, 0.0)
        for name, expr in measures.items()
    }
    return Profile(costs, failures)


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[Measure] = ()
) -> DataFrame:
    """Add ``rejected_by`` (the first rule a document fails) and the ``kept`` flag.

    Each measure is computed once, when a rule first needs it, and only for documents not yet
    rejected. Measures in ``report`` are computed for all documents and added as columns.
    """
    limit_arrow_batch_size(docs)
    measure_cols: dict[str, str] = {}
    reason_col = unique_column_name(docs, "_rejected_by")
    df = docs.withColumn(reason_col, lit(None).cast("string"))

    def add_measures(df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
        text = when(col(reason_col).isNull(), text_or_empty())
        missing = [measure for measure in measures if measure.name not in measure_cols]
        measure_cols.update(
            {
                measure.name: unique_column_name(docs, f"_{measure.name}")
                for measure in missing
            }
        )
        return df.withColumns(
            {measure_cols[m.name]: m.of(text).cast("long") for m in missing}
        )

    df = add_measures(df, report)
    for rule in rules:
        df = add_measures(df, rule.measures)
        reason = coalesce(reason_col, when(rule.verdict(measure_cols), rule.name))
        df = with_column_once(df, reason_col, reason)

    output_cols = {measure.name: col(measure_cols[measure.name]) for measure in report}
    output_cols |= {"rejected_by": col(reason_col), "kept": col(reason_col).isNull()}
    return df.withColumns(output_cols).drop(reason_col, *measure_cols.values())


def check_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[Measure] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Order the rules using a sample of ``sample_size`` texts, then evaluate every document in full.

    Adds the columns from :func:`apply_cascade`, overwriting any with the same names. Null text is
    treated as empty: all its counts are 0 and it is rejected as too short. Rows are evaluated
    independently, including duplicates, with no shuffle. Tied rules keep their input order, and
    empty input returns no rows.
    """
    return apply_cascade(
        docs, profile_rules(docs, rules, sample_size).order(rules, report), report
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the documents that pass :func:`check_quality`, with their columns unchanged."""
    checked = check_quality(docs.select("text", struct("*").alias("doc")), rules)
    return checked.filter("kept").select("doc.*")
