"""Test windows, running totals and other ordered operations against reference implementations."""

import itertools
import random
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from moodline.catalog import get_reference_sql
from moodline.operators.change_points import segment_by_change_points
from moodline.operators.correlation import correlate
from moodline.operators.ordered import RunningTotal, merge_runs, running_totals
from moodline.operators.smoothing import smooth
from moodline.operators.viewers import received_by_sessions
from moodline.operators.windows import Windows, long_window_means, window_means
from moodline.plans.timelines import sentiment_change_points
from moodline.session import default_settings
from tests.support import START, assert_rows_equal, at, frame, query

SECOND = timedelta(seconds=1)
POINT_SCHEMA = (
    "topic string, partition_no long, msg_offset long, ts timestamp, sentiment double"
)


@pytest.fixture
def small_pieces(spark):
    """Use small partitions and Arrow batches so that small inputs cross many boundaries."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    with default_settings(spark, settings):
        yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def make_points(spark, seconds_and_values):
    rows = [
        ("t", 0, n, at(s), value) for n, (s, value) in enumerate(seconds_and_values)
    ]
    return spark.createDataFrame(rows, POINT_SCHEMA)


def test_tumbling_and_sliding_windows(spark):
    scores = make_points(spark, [(0, 0.25), (1, 0.75), (2, 1.0), (4, None), (6, 0.0)])
    columns = "window_end", "avg_sentiment"
    assert_rows_equal(
        window_means(scores).select(*columns),
        [(at(2), 0.5), (at(4), 1.0), (at(8), 0.0)],
    )

    sliding = Windows(4 * SECOND, 2 * SECOND)
    expected = [(at(2), 0.5), (at(4), 2 / 3), (at(6), 1.0), (at(8), 0.0), (at(10), 0.0)]
    assert_rows_equal(window_means(scores, sliding).select(*columns), expected)
    assert_rows_equal(long_window_means(scores, sliding, []).select(*columns), expected)


@pytest.mark.parametrize(("length", "slide"), [(0, None), (2, 0), (2, 3)])
def test_rejects_invalid_windows(length, slide):
    with pytest.raises(ValueError, match="advance"):
        Windows(length * SECOND, None if slide is None else slide * SECOND)


def test_running_totals_across_blocks_and_partitions(spark, small_pieces):
    rng = random.Random(1)
    rows = [(rng.choice("aaab"), n, rng.choice([None, *range(99)])) for n in range(300)]
    value_col = col("value")
    totals = {
        "sum": RunningTotal("sum", value_col),
        "max": RunningTotal("max", value_col),
        "min_ahead": RunningTotal("min", value_col, ahead=True),
    }
    df = spark.createDataFrame(rows, "key string, n long, value long")

    def compute_expected_row(key, n, value):
        preceding = [v for k, m, v in rows if k == key and m < n and v is not None]
        following = [v for k, m, v in rows if k == key and m > n and v is not None]
        return (
            key,
            n,
            value,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    result = running_totals(df, ["key"], ["n"], totals, block_bits=2)
    assert_rows_equal(result, itertools.starmap(compute_expected_row, rows))


def test_merges_overlapping_runs_across_time_buckets(spark):
    intervals = [(0, 9000), (2000, 2001), (5000, 5000), (9001, 9002), (9003.5, 9004)]
    runs = spark.createDataFrame(
        [("k", at(first), at(last), 1) for first, last in intervals],
        "key string, first_ts timestamp, last_ts timestamp, n long",
    )
    expected = [("k", at(0), at(9002), 4), ("k", at(9003.5), at(9004), 1)]
    assert_rows_equal(merge_runs(runs, ["key"], SECOND), expected)


@pytest.mark.parametrize("weight", [0.01, 0.1, 1.0])
def test_exponential_smoothing_across_batches_and_partitions(
    spark, small_pieces, weight
):
    rng = random.Random(2)
    # These timestamps span the end of daylight saving time in the session time zone.
    timestamps = [at(days=249, minutes=rng.randrange(0, 480, 10)) for _ in range(400)]
    rows = [
        (rng.choice("aaaaabc"), n % 3, n, t, rng.uniform(-5, 5))
        for n, t in enumerate(timestamps)
    ]
    ewma_by_topic, expected = {}, []
    for row in sorted(rows, key=lambda row: (row[3], row[1], row[2])):
        ewma_by_topic[row[0]] = weight * row[4] + (1 - weight) * ewma_by_topic.get(
            row[0], row[4]
        )
        expected.append((*row, ewma_by_topic[row[0]]))
    assert_rows_equal(
        smooth(spark.createDataFrame(rows, POINT_SCHEMA), weight), expected
    )


def test_extreme_mean_does_not_reduce_precision_for_other_sessions(spark, small_pieces):
    published = make_points(
        spark, [(0, 1e300), (1, -3e9), (2, 0.1), (3, 0.2), (4, 1e6), (5, 0.0)]
    )
    intervals = [(0, 1), (1, 3), (2, 4), (3, 9)]
    sessions = [
        {"session_id": n, "connected_at": at(start), "disconnected_at": at(end)}
        for n, (start, end) in enumerate(intervals)
    ]
    received = received_by_sessions(
        published, frame(spark, "viewer_sessions", sessions)
    )
    expected = [1e300, (0.1 - 3e9) / 2, 0.15, (1e6 + 0.2) / 3]
    assert_rows_equal(
        received.select("session_id", "avg_sentiment"), enumerate(expected)
    )


def test_tiled_correlation_matches_numpy(spark):
    rng = random.Random(3)
    series = {
        term: {h: rng.random() for h in rng.sample(range(60), 40)} for term in range(9)
    }
    series[9] = dict.fromkeys(range(60), 0.3)
    series[10] = {hour: 0.7 + 1e-5 * value for hour, value in series[0].items()}
    series[11] = {hour: rng.random() for hour in range(5)}
    rows = [
        (term, at(hours=h), mean) for term in series for h, mean in series[term].items()
    ]

    expected = []
    for a, b in itertools.combinations(series, 2):
        paired_values = [
            (series[a][h], series[b][h]) for h in series[a] if h in series[b]
        ]
        if len(paired_values) >= 25:
            has_variance = np.ptp(paired_values, axis=0).min() >= 1e-9
            correlation = (
                np.corrcoef(*zip(*paired_values))[0, 1] if has_variance else None
            )
            expected.append((a, b, len(paired_values), correlation))
    df = spark.createDataFrame(
        rows, "term_id long, hour_start timestamp, avg_sentiment double"
    )
    assert_rows_equal(
        correlate(df, 25, tile_terms=3, tile_span=timedelta(hours=16)), expected
    )


def reference_segmentation(scores):
    """Run binary segmentation on time-ordered (ts, score) pairs using exact arithmetic."""
    buckets = [(ts - START) // timedelta(minutes=10) for ts, _ in scores]
    prefix_sums = list(itertools.accumulate(Fraction(score) for _, score in scores))
    n, best_split, best_gain = len(scores), None, 1
    for i in range(20, n - 19):
        mean_diff = prefix_sums[i - 1] / i - (prefix_sums[-1] - prefix_sums[i - 1]) / (
            n - i
        )
        gain = Fraction(i * (n - i), n) * mean_diff**2
        if buckets[i - 1] < buckets[i] and gain > best_gain:
            best_split, best_gain = i, gain
    if best_split is None:
        return [(scores[0][0], scores[-1][0], n, float(prefix_sums[-1] / n))]
    return reference_segmentation(scores[:best_split]) + reference_segmentation(
        scores[best_split:]
    )


def test_sample_change_points_match_reference(spark, sample):
    scores = query(
        sample, f"SELECT topic, ts, score FROM ({get_reference_sql('valid_scores')})"
    ).fetchall()
    expected = [
        (topic, *segment)
        for topic, rows in itertools.groupby(sorted(scores), key=lambda row: row[0])
        for segment in reference_segmentation([row[1:] for row in rows])
    ]
    assert len(expected) > len({topic for topic, *_ in scores})
    assert_rows_equal(sentiment_change_points(spark, sample), expected)


@pytest.mark.parametrize(
    "cells",
    [
        pytest.param(
            [(20, 0.0), (5, 0.5), (20, 1.0)], id="a tie goes to the earlier cut"
        ),
        pytest.param([(32, 0.25), (32, 0.5)], id="a gain of exactly one is too little"),
        pytest.param([(19, 0.0), (90, 1.0)], id="one side is too small"),
        pytest.param([(1, 0.5)], id="a single score"),
    ],
)
def test_change_point_edge_cases(spark, cells):
    scores = [
        (bucket * 600, value)
        for bucket, (n, value) in enumerate(cells)
        for _ in range(n)
    ]
    segments = segment_by_change_points(
        make_points(spark, scores), timedelta(minutes=10), 20, 1.0
    )
    assert_rows_equal(
        segments.drop("topic"),
        reference_segmentation([(at(s), value) for s, value in scores]),
    )
