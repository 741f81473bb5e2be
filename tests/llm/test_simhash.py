"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from moodline.llm import golay, jobs, simhash
from tests.llm.corpus import (
    SCHEMA,
    ascii_lower,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [
        column.count("1") for column in zip(*(f"{value:064b}" for value in hashes))
    ]
    return sum(
        (2 * n > len(hashes)) << bit for bit, n in enumerate(reversed(bit_counts))
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_rows(rows):
    hashed = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = {value for _, value in hashed}
    groups = reference_components(fingerprints, pairs_within_distance(fingerprints, 2))
    with_ids = [(doc_id, value) for doc_id, value in hashed if doc_id is not None]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, value in with_ids
                    if value in groups[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed
    ]


def test_words_within_two_bits_share_one_of_at_most_six_codewords():
    assert len(set(golay.syndromes(np.array(golay.bit_flip_masks(23, 3))))) == 2**11
    # The Golay code is linear, so testing one word per syndrome covers all words.
    decoder = golay.Decoder()
    words = np.arange(2**11) + (0b101100111010 << 11)
    codewords = decoder.nearby(words)
    assert {len(set(row)) for row in codewords} == {1, 6}
    for mask in golay.bit_flip_masks(23, 2):
        assert (
            (codewords[:, :, None] == decoder.nearby(words ^ mask)[:, None])
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize(
    "distance, max_bucket", [(1, 2), (2, 1), (2, 4), (2, 999), (3, 6), (4, 999)]
)
def test_connected_components_match_brute_force(spark, distance, max_bucket):
    rng, values = random.Random(distance), set()
    for n_variants in [1] * 150 + [5] * 20 + [60]:
        cluster = [rng.getrandbits(64)]
        for _ in range(n_variants):
            flipped_bits = rng.sample(range(64), rng.randint(distance, distance + 1))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        values.update(value - 2**63 for value in cluster)
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = simhash.link_fingerprints(fingerprints, distance, max_bucket).collect()
    assert reference_components(values, edges) == reference_components(
        values, pairs_within_distance(values, distance)
    )


def test_sample_groups_match_brute_force(spark, sample, sample_rows):
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in expected_rows(sample_rows)
    ]
    assert_rows_equal(jobs.near_duplicate_groups(spark, sample), expected)


def test_edge_case_groups_match_brute_force(odd, no_broadcasts):
    rows = simhash.near_duplicates(odd).collect()
    unsigned = [(doc_id, value % 2**64, min_id) for doc_id, value, min_id in rows]
    assert_rows_equal(unsigned, expected_rows(edge_case_rows()))


def test_deduplication_keeps_one_row_per_group(odd):
    deduplicated = simhash.drop_near_duplicates(odd)
    min_ids = {value: min_id for _, value, min_id in expected_rows(edge_case_rows())}
    assert deduplicated.dtypes == odd.dtypes
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        min_ids.values()
    )


def test_deduplicates_identical_rows_with_broadcast_disabled(spark, no_broadcasts):
    unique_rows = [(n, generate_text(n, 60), "en", "web", 1) for n in range(1, 5)]
    rows = unique_rows + [unique_rows[0]] * 30 + [(None, *unique_rows[1][1:])] * 30
    assert_rows_equal(
        simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)), unique_rows
    )


def test_empty_input_returns_no_rows(empty):
    assert simhash.near_duplicates(empty).collect() == []
