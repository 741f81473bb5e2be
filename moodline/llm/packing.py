"""Pack documents into training windows by minimum bin slack (Gupta and Ho, 1999).

Each document is split into as many full windows as possible, and the remainder is buffered in a
pool. Each pooled window takes the longest piece, then the multiset of lengths that minimizes slack.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from moodline.llm.frames import limit_arrow_batch_size, doc_id, text_or_empty
from moodline.llm.tokenizing import ID_TYPE, Encoder
from moodline.llm.words import slice_batches

_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "row_id",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)

_ID_BITS_PER_TASK = 32
_WINDOWS_PER_BATCH = 256
_SLICE_BYTES = 2 * 1024 * 1024


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    row_id: int
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, stop: int) -> Piece:
        """Return the slice of this piece covering token offsets ``[start, stop)``."""
        ids = self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
        return Piece(self.row_id, self.doc_id, self.doc_tokens, self.start + start, ids)


def find_best_fit(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return the item count per length that best fills ``capacity`` without exceeding it.

    Solves bounded subset sum over (length, count) pairs with a bitset, where bit ``s`` is set if
    the sum ``s`` is reachable. Counts are split into groups of 1, 2, 4 and so on. The search stops
    at the first exact fit, so lengths listed earlier are preferred.
    """
    mask = (2 << capacity) - 1
    reachable = 1
    steps = []
    for length, n in length_counts:
        n, group_size = min(n, capacity // length), 1
        while n:
            group_size = min(group_size, n)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            n, group_size = n - group_size, 2 * group_size
        if reachable >> capacity:
            break

    selected: Counter[int] = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


class PiecePool:
    """A buffer of pieces shorter than a window, indexed by length."""

    def __init__(self, capacity: int, max_slack: int) -> None:
        self.capacity = capacity
        self.max_slack = max_slack
        self.n_tokens = 0
        self._waiting: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        """Add a piece to the pool."""
        self._waiting[piece.length].append(piece)
        self.n_tokens += piece.length

    def next_window(self) -> list[Piece]:
        """Pop the pieces that best fill one window, starting with the longest buffered piece."""
        window = [self._take(max(self._waiting))]
        slack = self.capacity - window[0].length
        candidate_lengths = sorted(
            (length for length in self._waiting if length <= slack), reverse=True
        )
        length_counts = (
            (length, len(self._waiting[length])) for length in candidate_lengths
        )
        for length in find_best_fit(length_counts, slack).elements():
            window.append(self._take(length))
            slack -= length
        if slack > self.max_slack and self._waiting:
            oversized = self._take(max(self._waiting))
            window.append(oversized.part(0, slack))
            self.add(oversized.part(slack, oversized.length))
        return window

    def _take(self, length: int) -> Piece:
        piece = self._waiting[length].pop()
        if not self._waiting[length]:
            del self._waiting[length]
        self.n_tokens -= length
        return piece


def fill_windows(
    documents: Iterable[Piece], pool: PiecePool, pool_windows: int
) -> Iterator[list[Piece]]:
    """Pack all documents into windows, buffering at most ``pool_windows`` windows of tokens."""
    for document in documents:
        remainder_start = document.length - document.length % pool.capacity
        for start in range(0, remainder_start, pool.capacity):
            yield [document.part(start, start + pool.capacity)]
        if remainder_start < document.length:
            pool.add(document.part(remainder_start, document.length))
        while pool.n_tokens > pool_windows * pool.capacity:
            yield pool.next_window()
    while pool.n_tokens:
        yield pool.next_window()


def pack(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    max_slack: int = 16,
    pool_windows: int = 4096,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and pack them into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian
    uint32 values. Every token belongs to exactly one piece. A piece shorter than a window is split
    only to fill a window whose best fit leaves more than ``max_slack`` tokens of padding, so only
    the last sequence of a partition can exceed that limit.

    No shuffle is needed: each task packs its own partition in a deterministic order, so a retried
    task produces the same sequences. Sequence ids are unique but not consecutive.

    A null or empty text produces only ``end_id``. Texts are never truncated. Duplicate rows and
    rows with a null id are packed individually and distinguished by ``row_id``. Other columns are
    ignored, and empty input produces no rows.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "The capacity must be positive and the slack must not be negative."
        )
    limit_arrow_batch_size(docs)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        encoder = tokenizer_bc.value["encoder"]
        row_ids = _unique_ids()
        for batch in slice_batches(batches, _SLICE_BYTES):
            encoded = encoder.encode(batch["text"])
            for key, ids in zip(batch["doc_id"].to_pylist(), encoded.to_pylist()):
                yield Piece(
                    next(row_ids),
                    key,
                    len(ids) // ID_TYPE.itemsize + 1,
                    0,
                    ids + eos_bytes,
                )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = fill_windows(
            tokenize_batches(batches), PiecePool(capacity, max_slack), pool_windows
        )
        sequences = zip(_unique_ids(), windows)
        while rows := [
            row for seq in islice(sequences, _WINDOWS_PER_BATCH) for row in _rows(*seq)
        ]:
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    return (
        docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def _unique_ids() -> Iterator[int]:
    return count(TaskContext.get().partitionId() << _ID_BITS_PER_TASK)


def _rows(sequence_id: int, window: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in window:
        location = (sequence_id, offset, piece.row_id)
        yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, *location, piece.ids
        offset += piece.length


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack` into one row per training sequence.

    Returns ``sequence_id``, ``n_tokens``, the start ``offsets`` of the pieces, and ``ids``.
    Sequences are padded to ``capacity`` unless their length is a power of two, in which case they
    can be batched without padding.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("parts"),
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = rpad(ids, (length * ID_TYPE.itemsize).cast("int"), padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        padded.alias("ids"),
    )
