"""Test that content-defined chunking matches a byte-by-byte gear hash and is shift-resistant."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit

from moodline.llm import chunking
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_rows_equal


def reference_fingerprint(text, target_size=64):
    data = (text or "").encode()
    gear = chunking.GEAR.tolist()
    chunks, start, rolling_hash = set(), 0, 0
    for end, byte in enumerate(data, 1):
        rolling_hash = ((rolling_hash << chunking.GEAR_SHIFT) + gear[byte]) % 2**32
        size = end - start
        cut_prob = (0.5 if end - start < target_size else 2) / target_size
        if (
            size >= target_size / 4
            and rolling_hash < cut_prob * 2**32
            or size == 4 * target_size
            or end == len(data)
        ):
            chunks.add((xxhash.xxh3_64_intdigest(data[start:end]), size))
            start, rolling_hash = end, 0
    return np.array(sorted(chunks), chunking.CHUNK_DTYPE).tobytes()


def test_edge_case_fingerprints_match_reference(odd):
    fingerprinted_df = chunking.fingerprint_documents(odd)
    assert fingerprinted_df.columns == odd.columns
    expected = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in edge_case_rows()
    ]
    assert_rows_equal(fingerprinted_df.select("doc_id", "fingerprint"), expected)


def test_chunk_sizes_are_close_to_target_size():
    text = generate_text(1, 50_000)
    (fingerprint,) = chunking.Chunker(512).fingerprints(pa.array([text])).to_pylist()
    assert fingerprint == reference_fingerprint(text, 512)
    sizes = np.frombuffer(fingerprint, chunking.CHUNK_DTYPE)["length"]
    assert (
        sizes.mean() == pytest.approx(512, rel=0.3) and sizes.std() < 0.6 * sizes.mean()
    )


def test_containment_is_fraction_of_shared_bytes_regardless_of_offset(spark):
    a = generate_text(1, 2000)
    b = generate_text(2, 2000)
    cases = [
        (a, a, 1),
        (a, f"x{a}", 1),
        (a, b + a, 1),
        (a + b, b, 0.5),
        (a + b, b + a, 1),
    ]
    cases += [(a, b, 0), ("", None, 1), ("", a, 0), (a, "", 0)]
    pairs = spark.createDataFrame(
        [case[:2] for case in cases], "part string, whole string"
    )
    ratios = pairs.select(
        chunking.containment(*map(chunking.fingerprint, pairs.columns))
    ).collect()
    assert [ratio for (ratio,) in ratios] == pytest.approx(
        [case[2] for case in cases], abs=0.05
    )
    null_containment = chunking.containment(lit(None).cast("binary"), lit(b""))
    assert pairs.select(null_containment).first()[0] is None


def test_containment_is_measured_against_all_earlier_documents(spark):
    a, b, c = (generate_text(seed, 1500) for seed in range(3))
    docs = documents(spark, [a, b, a, b + a, c + a, None])
    ratios = dict(chunking.compute_containment(docs).collect())
    assert ratios == pytest.approx(dict(enumerate([0, 0, 1, 1, 0.5, 0])), abs=0.05)


def test_empty_input_returns_no_rows(empty):
    assert chunking.fingerprint_documents(empty).collect() == []
    assert chunking.compute_containment(empty).collect() == []
