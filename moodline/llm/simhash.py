"""Near-duplicate detection using SimHash (Charikar, 2002) and Golay-code fuzzy hashing.

Each fingerprint is split into three segments, and each segment is decoded to a few nearby Golay
codewords. By the pigeonhole principle, fingerprints within Hamming distance 2 match in one segment
and share a codeword in the next; within distance 4, they share codewords in two segments. These
combinations are the join keys.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from moodline.llm import golay
from moodline.llm.frames import (
    limit_arrow_batch_size,
    doc_id,
    salted_join,
    row_key,
    stage_with_row_ids,
    text_bytes,
)
from moodline.operators.graphs import connected_components
from moodline.operators.tuning import is_broadcastable, join_lookup, unique_column_name
from moodline.session import stage

HASH_SEED = 42
MAX_DISTANCE = 4

# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

_SHINGLES_PER_VOTE = 2**16 - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingle hashes."""
    words = text.lower().split()
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_VOTE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of ``text`` as a signed long, after lowercasing ASCII letters."""

    @arrow_udf("long")
    def simhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhashes(text_bytes())


def _stage_fingerprints(
    docs: DataFrame, shingle_words: int, *extra_cols: Column
) -> DataFrame:
    limit_arrow_batch_size(docs)
    fingerprint_col = fingerprint(shingle_words).alias("fingerprint")
    return stage_with_row_ids(docs.select(doc_id(), *extra_cols, fingerprint_col))


def generate_blocking_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Expand each fingerprint into (key, fingerprint) rows so that near-duplicates share a key."""
    decoder = golay.Decoder()

    @arrow_udf("array<int>")
    def nearby_codewords(values: pa.Array) -> pa.Array:
        indices = decoder.nearby(values.to_numpy())
        offsets = np.arange(len(values) + 1, dtype=np.int32) * indices.shape[1]
        return pa.ListArray.from_arrays(offsets, indices.ravel())

    segments = [
        shiftrightunsigned("fingerprint", start).bitwiseAND(2**width - 1)
        for start, width in _SEGMENTS
    ]
    segment_pairs = [
        struct(
            lit(i).alias("turn"),
            segment.alias("first"),
            segments[i - 1].alias("second"),
        )
        for i, segment in enumerate(segments)
    ]
    df = fingerprints.select("fingerprint", inline(array(*segment_pairs)))
    for fuzzy_col in (
        ["second"] if max_distance < len(_SEGMENTS) else ["first", "second"]
    ):
        df = df.withColumn(
            fuzzy_col, explode(array_distinct(nearby_codewords(fuzzy_col)))
        )
    pair_key = shiftleft(col("first").cast("long"), golay.INDEX_BITS) + col("second")
    return df.select(
        (pair_key * len(_SEGMENTS) + col("turn")).alias("key"), "fingerprint"
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 16
) -> DataFrame:
    """Return edges (a, b) that connect all fingerprints within ``max_distance`` of each other.

    The input must be distinct. Fingerprints that share a blocking key are self-joined and verified.
    Buckets larger than ``max_bucket_size`` use an equally exact method that avoids the self-join.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits.")
    keyed = stage(generate_blocking_keys(fingerprints, max_distance))
    shared_keys = keyed.groupBy("key").count().filter(col("count") > 1)
    buckets = stage(
        shared_keys.select("key", (col("count") > max_bucket_size).alias("crowded"))
    )
    members = stage(join_lookup(keyed, buckets, "key", spread_by="fingerprint"))

    small_buckets = members.filter(~col("crowded")).select("key", "fingerprint")
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    candidate_pairs = small_buckets.toDF("key", "a").join(
        small_buckets.toDF("key", "b"), "key"
    )
    verified = candidate_pairs.filter(
        (col("a") < col("b")) & (distance <= max_distance)
    )
    hot_key_members = members.filter("crowded").select("fingerprint").distinct()
    return (
        verified.select("a", "b")
        .union(_link_by_midpoints(hot_key_members, max_distance))
        .distinct()
    )


def _link_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints by Hamming midpoint; two share one exactly when within ``max_distance``."""
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks = np.array(golay.bit_flip_masks(64, outer_radius), np.uint64).view(np.int64)
    midpoint_window = Window.partitionBy(col("fingerprint").bitwiseXOR(col("mask")))
    representative = F.min(
        when(bit_count("mask") <= inner_radius, col("fingerprint"))
    ).over(midpoint_window)
    return (
        fingerprints.withColumn("mask", explode(lit(masks)))
        .select(representative.alias("a"), col("fingerprint").alias("b"))
        .filter(col("a") != col("b"))
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = 2, max_bucket_size: int = 16
) -> DataFrame:
    """Label staged (row_no, fingerprint) rows with their connected ``component``.

    Fingerprints are deduplicated first, so exact duplicates add no linking cost.
    """
    edges = link_fingerprints(
        df.select("fingerprint").distinct(), max_distance, max_bucket_size
    )
    components = stage(
        connected_components(edges).withColumnRenamed("node", "fingerprint")
    )
    labelled = join_lookup(
        df, components, "fingerprint", spread_by="row_no", how="left"
    )
    return stage(labelled.withColumn("component", coalesce("component", "fingerprint")))


def near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in a document's connected component, including its own.

    A text shorter than the shingle size forms one shingle. Null or blank text has fingerprint 0
    and is linked normally. Long texts are not truncated, and a bit with a tied vote is set to 0.
    Duplicate rows are preserved, null ids are skipped when choosing ``component_id``, other columns
    are ignored, and empty input returns no rows.
    """
    grouped = group_fingerprints(_stage_fingerprints(docs, shingle_words), max_distance)
    min_id = F.min("doc_id").alias("first")
    size = count("*").alias("n")
    component_stats = grouped.groupBy("component").agg(min_id, size)
    duplicate_components = stage(component_stats.filter(col("n") > 1).drop("n"))
    labelled = join_lookup(
        grouped, duplicate_components, "component", spread_by="row_no", how="left"
    )
    component_id = coalesce("first", "doc_id").alias("component_id")
    return labelled.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per :func:`near_duplicates` component, with its columns unchanged.

    The row with the smallest id is kept; null ids sort last, and ties are broken by content.
    """
    key_col = unique_column_name(docs, "row_key")
    fingerprints = _stage_fingerprints(
        docs, shingle_words, row_key(docs).alias(key_col)
    )
    grouped = group_fingerprints(fingerprints, max_distance)
    row_counts = grouped.groupBy("component", "doc_id", key_col).agg(
        count("*").alias("n_rows")
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", key_col, "n_rows")
    first_rows = row_counts.groupBy("component").agg(F.min(sort_key).alias("row"))
    canonical_keys = stage(first_rows.select(f"row.{key_col}", "row.n_rows"))

    # Most documents are kept, so anti-join against the smaller set of keys to drop.
    unique_keys = canonical_keys.filter("n_rows = 1")
    duplicate_keys = canonical_keys.filter("n_rows > 1")
    keys_to_drop = stage(grouped.select(key_col).subtract(unique_keys.select(key_col)))
    keyed = docs.withColumn(key_col, row_key(docs))

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        if is_broadcastable(keys):
            return keyed.join(broadcast(keys), key_col, how)
        return salted_join(keyed, keys, key_col, how)

    deduplicated = filter_by_keys(keys_to_drop, "anti")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            filter_by_keys(duplicate_keys, "semi").dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)
