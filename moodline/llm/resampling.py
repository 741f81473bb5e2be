"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

A bag-of-n-grams model over hashed unigrams and bigrams is fitted to each of the target and raw
corpora. A document's weight is its likelihood ratio under the two models. Taking the top k by log
weight plus Gumbel noise samples without replacement in proportion to those weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, log, shiftrightunsigned, xxhash64

from moodline.llm.frames import (
    limit_arrow_batch_size,
    doc_id,
    running_total,
    stage_with_row_ids,
    text_or_empty,
)
from moodline.llm.words import Words, slice_bounds, sum_counts

# Odd multiplier (2^64 divided by the golden ratio) that makes bigram hashes order-sensitive.
_PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def hashed_ngrams(texts: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram.

    A run of punctuation is treated as a separate token.
    """
    words = Words.of(pc.replace_substring_regex(texts, "[[:punct:]]+", r" \0 "))
    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    unigram_hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    starts = words.window_starts(2)
    hashes = np.append(
        unigram_hashes,
        unigram_hashes[starts] * _PAIR_FACTOR + unigram_hashes[starts + 1],
    )
    buckets = (hashes >> np.uint64(64 - hash_bits)).view(np.int64)
    return buckets, np.append(words.text_of, words.text_of[starts])


def count_ngrams(docs: DataFrame, hash_bits: int) -> np.ndarray:
    """Count n-grams per hash bucket across all documents."""

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            hashed_ngrams(batch["text"], hash_bits)[0], minlength=2**hash_bits
        )

    limit_arrow_batch_size(docs)
    return sum_counts(
        docs.select(text_or_empty().alias("text")), count_batch, 2**hash_bits
    )


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw corpus probability for each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, raw: DataFrame, target: DataFrame, hash_bits: int = 13, prior: float = 10.0
    ) -> ImportanceModel:
        """Fit the model on both full corpora, using ``2 ** hash_bits`` buckets.

        The target is smoothed with ``prior`` raw n-grams per bucket, so a bucket that is missing
        from a small target penalizes a document only slightly.
        """
        raw_counts = count_ngrams(raw, hash_bits)
        target_counts = count_ngrams(target, hash_bits)
        raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
        smoothed = target_counts + prior * len(raw_probs) * raw_probs
        return cls(np.log(smoothed / smoothed.sum() / raw_probs))

    def log_weight(self, text: Column) -> Column:
        """Return the log importance weight of a non-null text."""
        log_ratios = self.log_ratios
        hash_bits = len(log_ratios).bit_length() - 1

        @arrow_udf("double")
        def log_weights(texts: pa.Array) -> pa.Array:
            weights = np.zeros(len(texts))
            for start, stop in slice_bounds(texts):
                buckets, text_indices = hashed_ngrams(texts[start:stop], hash_bits)
                weights[start:stop] = np.bincount(
                    text_indices, log_ratios[buckets], stop - start
                )
            return pa.array(weights)

        return log_weights(text)


def gumbel_noise(*keys: Column | str) -> Column:
    """Derive standard Gumbel noise from a hash of the keys, so task retries are deterministic."""
    uniform = (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2**52
    return -log(-log(uniform))


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, *, seed: int = 0
) -> DataFrame:
    """Sample ``k`` documents, returning ``doc_id``, ``log_weight``, ``rank`` and ``kept`` for all rows.

    ``rank`` is the 1-based sampling order, so a smaller sample can be taken without rerunning.

    Null or empty text has weight 1, as does every text if the target was empty. Long texts are not
    truncated. Duplicate rows get the same noise and consecutive ranks; other ties are broken by
    ascending id, nulls first. Other columns are ignored, and empty input returns no rows.
    """
    weighted = docs.select(
        doc_id(),
        model.log_weight(text_or_empty()).alias("log_weight"),
        gumbel_noise(lit(seed), doc_id(), text_or_empty()).alias("noise"),
    )
    sort_key = (col("log_weight") + col("noise")).desc()
    ranked = running_total(
        stage_with_row_ids(weighted), "rank", lit(1), [sort_key, "doc_id", "row_no"]
    )
    return ranked.select(
        "doc_id", "log_weight", "rank", (col("rank") <= k).alias("kept")
    )
