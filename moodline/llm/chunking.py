"""Fingerprint texts using content-defined chunking with FastCDC normalization (Xia et al., 2016).

A chunk boundary depends only on the bytes just before it, so an edit changes nearby chunks and
leaves the rest intact even if their offsets shift. A fingerprint is a text's set of
(chunk digest, chunk length) pairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    conv,
    explode_outer,
    lit,
    substring,
    transform,
    zeroifnull,
)

from moodline.llm.frames import limit_arrow_batch_size, doc_id
from moodline.llm.words import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    slice_bounds,
)
from moodline.session import stage

CHUNK_DTYPE = np.dtype([("digest", ">u8"), ("length", ">u2")])

GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)

# The 32-bit rolling hash shifts two bits per byte, so it depends only on the last 16 bytes.
GEAR_SHIFT = 2
_WINDOW = 32 // GEAR_SHIFT

_SLICE_BYTES = 256 * 1024


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks of about ``normal`` bytes, from a quarter to four times that size.

    The per-byte boundary probability is ``0.5 / normal`` below the target size and ``2 / normal``
    from there on, which narrows the chunk size distribution.
    """

    normal: int = 64

    def __post_init__(self) -> None:
        if not 4 * _WINDOW <= self.normal < 2**14:
            raise ValueError(
                f"The normal size must be from {4 * _WINDOW} to {2**14 - 1} bytes."
            )

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> Iterator[int]:
        """Yield the end offset of each chunk of the texts concatenated in ``data``."""
        hashes, span = GEAR[data], 1
        while span < _WINDOW:
            hashes[span:] += hashes[:-span] << (GEAR_SHIFT * span)
            span *= 2
        target_size = self.normal
        min_size = self.normal // 4
        max_size = self.normal * 4
        sentinel = len(data) + max_size
        strict_cuts, loose_cuts = (
            [*(np.flatnonzero(hashes < threshold) + 1).tolist(), sentinel]
            for threshold in (2**31 // target_size, 2**33 // target_size)
        )
        for offset, end in pairwise(text_offsets.tolist()):
            while offset < end:
                candidate = strict_cuts[bisect_left(strict_cuts, offset + min_size)]
                if candidate >= offset + target_size:
                    candidate = loose_cuts[
                        bisect_left(loose_cuts, offset + target_size)
                    ]
                offset = min(candidate, offset + max_size, end)
                yield offset

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct chunks as :data:`CHUNK_DTYPE` records sorted by digest."""
        data, text_offsets = flatten_bytes(texts)
        bounds, raw = [0, *self.cuts(data, text_offsets)], data.tobytes()
        digests = [
            xxhash.xxh3_64_intdigest(raw[start:end]) for start, end in pairwise(bounds)
        ]
        digests, bounds = np.array(digests, np.uint64), np.array(bounds)
        text_indices = np.searchsorted(text_offsets, bounds[1:]) - 1

        order = np.lexsort((digests, text_indices))
        order = order[~_same_as_previous(digests[order], text_indices[order])]
        chunks = np.rec.fromarrays(
            [digests[order], np.diff(bounds)[order]], dtype=CHUNK_DTYPE
        )
        n_chunks = np.bincount(text_indices[order], minlength=len(texts))
        return unflatten_bytes(
            chunks, lengths_to_offsets(n_chunks) * CHUNK_DTYPE.itemsize
        )


def _same_as_previous(digests: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    is_duplicate = np.zeros(len(digests), bool)
    is_duplicate[1:] = (digests[1:] == digests[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return is_duplicate


def fingerprint(text: Column | str, chunker: Chunker = Chunker()) -> Column:
    """Compute the binary fingerprint of a full text. Null or empty text gives empty bytes."""

    @arrow_udf("binary")
    def fingerprints(texts: pa.Array) -> pa.Array:
        batches = (
            texts[start:stop] for start, stop in slice_bounds(texts, _SLICE_BYTES)
        )
        return pa.concat_arrays([chunker.fingerprints(batch) for batch in batches])

    return fingerprints(coalesce(text, lit("")).cast("binary"))


def _containment_ratio(query: bytes, reference: bytes) -> float:
    if not query or not reference:
        return float(query == reference)
    chunks = np.frombuffer(query, CHUNK_DTYPE)
    ref_digests = np.frombuffer(reference, CHUNK_DTYPE)["digest"]
    candidates = ref_digests.take(
        ref_digests.searchsorted(chunks["digest"]), mode="clip"
    )
    return (
        chunks["length"][candidates == chunks["digest"]].sum() / chunks["length"].sum()
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Compute the length-weighted fraction (0 to 1) of ``query`` chunks found in ``reference``.

    Returns 1 if both fingerprints are empty, 0 if only one is, and null if either is null.
    """

    @arrow_udf("double")
    def containments(queries: pa.Array, references: pa.Array) -> pa.Array:
        pairs = zip(queries.to_pylist(), references.to_pylist())
        ratios = [None if None in pair else _containment_ratio(*pair) for pair in pairs]
        return pa.array(ratios, pa.float64())

    return containments(query, reference)


def fingerprint_documents(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``.

    Rows are processed independently, so identical texts get identical fingerprints and there is
    no shuffle. Null text is treated as empty, long texts are chunked in full, other columns are
    preserved, and empty input returns no rows.
    """
    limit_arrow_batch_size(docs)
    return docs.withColumn("fingerprint", fingerprint("text", chunker))


def compute_containment(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Compute the ``containment`` of each ``doc_id`` in the union of documents with smaller ids.

    This detects duplicates and texts assembled from earlier passages without pairwise comparison:
    each chunk is attributed to the first document that contains it. Rows with the same id count as
    one document, rows with a null id are dropped, and empty text has containment 0.
    """
    limit_arrow_batch_size(docs)
    fingerprinted = stage(
        docs.select(doc_id(), fingerprint("text", chunker).alias("chunks")).dropna()
    )
    n_chunks = (F.length("chunks") / CHUNK_DTYPE.itemsize).cast("int")
    records = transform(
        array_repeat(lit(0), n_chunks),
        lambda _, i: substring(
            "chunks", i * CHUNK_DTYPE.itemsize + 1, CHUNK_DTYPE.itemsize
        ),
    )
    chunks = fingerprinted.select(
        "doc_id", explode_outer(records).alias("chunk")
    ).distinct()
    length = conv(F.hex(substring("chunk", -2, 2)), 16, 10).cast("long")
    doc_sizes = chunks.groupBy("doc_id").agg(F.sum(length).alias("size"))
    first_occurrences = chunks.groupBy("chunk").agg(F.min("doc_id").alias("doc_id"))
    new_bytes = first_occurrences.groupBy("doc_id").agg(F.sum(length).alias("new"))
    ratio = zeroifnull(1 - zeroifnull("new") / col("size"))
    return doc_sizes.join(new_bytes, "doc_id", "left").select(
        "doc_id", ratio.alias("containment")
    )
