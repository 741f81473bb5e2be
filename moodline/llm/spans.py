"""Column expressions for locating regex matches and replacing spans of text.

Offsets are 0-based code point positions with exclusive ends. The text is never rescanned from the
start for each match, so long texts with many matches take roughly linear time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    concat,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

_BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often the lambdas in ``body`` reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in O(log n) passes."""
    passes = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
    strides = transform(passes, lambda power: F.pow(2, power).cast("int"))

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    return aggregate(strides, numbers, scan_step)


def find_all(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost, non-overlapping matches as (start, end, value, before, after) structs.

    ``before`` and ``after`` hold the surrounding context, truncated at the adjacent match.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["values"], parts["gaps"]
        offset_deltas = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, lambda a, b: a + b),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(context_chars)).alias("before"),
                left(gaps[i + 1], lit(context_chars)).alias("after"),
            ),
        )

    def with_gaps(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern))
        return struct(matches.alias("values"), gaps.alias("gaps"))

    return let(let(regexp_extract_all(text, lit(pattern), 0), with_gaps), build_spans)


def replace_spans(
    text: Column, spans: Column, label: Callable[[Column], Column]
) -> Column:
    """Replace each (start, end) span in the text with its label. ``spans`` must be sorted.

    Overlapping spans are merged and replaced with the first span's label.
    """

    def rebuild_text(precomputed: Column) -> Column:
        blocks = precomputed["blocks"]
        max_ends = precomputed["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
            )
            joined = array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return substring(joined, start % _BLOCK_CHARS + 1, end - start)

        def render_span(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            replaced = concat(slice_text(prev_end, span["start"]), label(span))
            return when(span["start"] >= prev_end, replaced)

        tail = slice_text(array_max(max_ends), length(text))
        return concat(array_join(transform(spans, render_span), ""), tail)

    precomputed = struct(
        regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0).alias("blocks"),
        prefix_scan(spans["end"], greatest).alias("reach"),
    )
    return when(size(spans) > 0, let(precomputed, rebuild_text)).otherwise(text)
