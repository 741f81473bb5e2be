"""Word tokenization: a regex for Spark expressions and array helpers for Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays use roughly 20 times the memory of the input text.
_SLICE_BYTES = 4 * 1024 * 1024


def count_words(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def slice_bounds(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (start, stop) row ranges that each exceed ``max_bytes`` by at most one text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return pairwise(
        [0, *(np.flatnonzero(np.diff(ends // max_bytes)) + 1).tolist(), len(texts)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices to limit the byte size of the ``text`` column."""
    for batch in filter(len, batches):
        for start, stop in slice_bounds(batch["text"], max_bytes):
            yield batch[start:stop]


def sum_counts(
    texts: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], n_cells: int
) -> np.ndarray:
    """Sum vectors of ``n_cells`` counts over all batch slices, pre-aggregating per partition."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_cells, np.int64)
        for batch in slice_batches(batches):
            total += count_fn(batch)
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells.astype(np.int32), "n": total[cells]})

    partial_counts = texts.mapInArrow(count_partition, "cell int, n long")
    cell_totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_cells, np.int64)
    counts[cell_totals["cell"].to_numpy()] = cell_totals["n"].to_numpy()
    return counts


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`flatten_bytes`. Offsets are in bytes regardless of the dtype of ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lookup_indices(values: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Look up distinct values in a large, duplicate-free vocab; misses map to ``len(vocab)``."""
    matches = pc.index_in(vocab, value_set=values)
    indices = np.full(len(values), len(vocab), np.int32)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of a text batch. Word ``i`` is ``distinct[codes[i]]``."""

    distinct: pa.Array
    codes: np.ndarray
    text_of: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Tokenize texts, which must be non-null. If ``lower`` is set, lowercase ASCII letters."""
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower else texts
        )
        words = token_lists.flatten().cast(pa.binary())
        is_word = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(texts)
        )

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-word ``values`` for each text, or count its words if omitted."""
        totals = np.bincount(self.text_of, values, self.n_texts)
        return totals if values is None else totals.astype(np.float64)

    def places_in(self, vocab: pa.Array) -> np.ndarray:
        """Return each word's index in a duplicate-free vocab, or ``len(vocab)`` if absent."""
        return lookup_indices(self.distinct, vocab)[self.codes]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start positions of all ``size``-word windows that lie within one text."""
        end_text_indices = self.text_of[size - 1 :]
        return np.flatnonzero(end_text_indices == self.text_of[: len(end_text_indices)])
