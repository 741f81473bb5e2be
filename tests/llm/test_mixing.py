"""Test that the data mix meets its targets, stays within budget and interleaves sources."""

from collections import Counter

import pytest

from moodline.llm import jobs, mixing
from moodline.llm.mixing import plan_mix
from tests.llm.corpus import SCHEMA, edge_case_rows, split_words
from tests.support import assert_rows_equal


def redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: n % 3 + 1 for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if scale * weight > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_valid_mix(report, rows):
    assert Counter((r.doc_id, r.source, r.size) for r in report) == Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, _, source, _ in rows
    )
    sizes, sampled_sizes = Counter(), Counter()
    for row in report:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        assert row.taken in [n_copies * row.size for n_copies in range(4)]
    targets = redistributed_targets(sizes)
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert 0 <= sizes.total() - sampled_sizes.total() < max(row.size for row in report)
    return targets, sampled_sizes


def test_each_source_is_within_one_document_of_target(spark, sample, sample_rows):
    report = jobs.mix_sources(spark, sample).collect()
    targets, sampled_sizes = assert_valid_mix(report, sample_rows)
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            r.size for r in report if r.source == source
        )


def test_edge_case_mix_is_independent_of_partitioning(odd, no_broadcasts):
    mix = plan_mix(odd, (1, 2, 3))
    report = mix.report().collect()
    mixed = mix.apply(odd)
    assert_valid_mix(report, edge_case_rows())
    assert_rows_equal(plan_mix(odd.repartition(5), (1, 2, 3)).report(), report)
    assert mixed.dtypes == odd.dtypes
    assert sum(len(split_words(r.text)) for r in mixed.collect()) == sum(
        r.taken for r in report
    )


def test_mix_prefix_has_target_proportions(spark):
    sources = ["web"] * 200 + ["books"] * 40 + ["rare"] * 5 + ["unwanted"] * 55
    docs = spark.createDataFrame(
        [(n, "a b", "en", s, 3) for n, s in enumerate(sources)], SCHEMA
    )
    mixed = (
        plan_mix(docs, {"web": 1, "books": 2, "rare": 2}, share=0.5)
        .apply(docs)
        .collect()
    )
    assert Counter(row.source for row in mixed) == {"web": 45, "books": 90, "rare": 15}
    assert Counter(row.source for row in mixed[:50]) == {
        "web": 15,
        "books": 30,
        "rare": 5,
    }
    assert set(
        Counter(row.doc_id for row in mixed if row.source == "books").values()
    ) == {2, 3}
    assert max(row.doc_id for row in mixed if row.source == "web") > 100


def test_duplicate_row_sampled_once_appears_once(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "web", 3)] * 2, SCHEMA)
    assert plan_mix(docs, {"web": 1}, share=0.5).apply(docs).count() == 1


def test_rows_with_same_id_and_string_representation_stay_distinct(spark):
    rows = [(1, "a b", None, "web", 3), (1, "a b", "null", "web", 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert_rows_equal(plan_mix(docs, {"web": 1}).apply(docs), rows)


def test_mix_is_unchanged_when_row_repeats_exceed_per_task_limit(odd, monkeypatch):
    mix = plan_mix(odd, (1, 2, 3))
    expected = mix.apply(odd).collect()
    monkeypatch.setattr(mixing, "_WORDS_PER_RANGE", 179)
    assert mix.apply(odd).collect() == expected


def test_empty_input_returns_empty_mix(empty):
    assert plan_mix(empty, (1, 2, 3)).report().collect() == []
