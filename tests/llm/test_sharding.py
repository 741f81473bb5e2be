"""Tests for sharding: load balancing, group co-location and contiguous slot numbering."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import coalesce, col, crc32, lit

from moodline.llm import jobs, sharding
from tests.llm.corpus import edge_case_rows
from tests.support import assert_rows_equal


def sequential_loads(sizes, n_shards):
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return sorted(loads)


def scheduled_loads(spark, sizes, n_shards, block_size):
    groups = spark.createDataFrame(list(enumerate(sizes)), "group long, size long")
    assignments = sharding.schedule_groups(groups, n_shards, block_size).collect()
    loads = Counter()
    assert sorted(group for group, _ in assignments) == list(range(len(sizes)))
    for group, shard in assignments:
        loads[shard] += sizes[group]
    return sorted(loads.values())


def assert_valid_sharding(assignments):
    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())


def test_block_scheduling_approximates_sequential_loads_under_skew(spark):
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(6, 1.2)) + 1 for _ in range(3000)]
    sizes += [sum(sizes) // 2, sum(sizes) // 20]
    expected = sequential_loads(sizes, 8)
    assert scheduled_loads(spark, sizes, 8, block_size=5000) == expected
    block_loads = scheduled_loads(spark, sizes, 8, block_size=200)
    assert all(
        abs(load - target) < 0.005 * target
        for load, target in zip(block_loads, expected)
    )


def test_sample_sharding_matches_sequential_schedule(spark, sample, sample_rows):
    assignments = jobs.shard_documents(spark, sample).collect()
    texts = [(row.doc_id, row.text.encode()) for row in sample_rows]
    assert_rows_equal(
        [row[:3] for row in assignments],
        [(n, len(t) + 1, zlib.crc32(t)) for n, t in texts],
    )
    assert_valid_sharding(assignments)
    group_sizes = [
        n * (len(text) + 1) for text, n in Counter(text for _, text in texts).items()
    ]
    loads = [
        sum(row.size for row in assignments if row.shard == shard)
        for shard in range(16)
    ]
    assert sorted(loads) == sequential_loads(group_sizes, 16)


def test_edge_case_assignments_are_complete_and_independent_of_partitioning(
    odd, no_broadcasts
):
    extra_columns = [crc32(coalesce("text", lit(""))).alias("text_crc32")]
    assignments = sharding.assign_shards(odd, 4, carry=extra_columns).collect()
    sizes = [
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert_rows_equal([(row.doc_id, row.size) for row in assignments], sizes)
    assert_valid_sharding(assignments)
    assert_rows_equal(
        sharding.assign_shards(odd.repartition(5), 4, carry=extra_columns), assignments
    )


def test_write_shards_preserves_rows_and_colocates_sources(spark, odd, output):
    sharding.write_shards(odd, output, 3, together=col("source"))
    written = spark.read.parquet(output)
    assert_rows_equal(written.select(odd.columns[:5]), edge_case_rows())
    assert written.select("source", "shard").distinct().count() == 5


def test_empty_input_returns_no_rows(empty):
    assert sharding.assign_shards(empty).collect() == []
