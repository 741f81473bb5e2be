"""Tests that approximate jobs stay within their documented error bounds."""

import bisect
import random
from collections import Counter

import pytest

from moodline.catalog import get_reference_sql
from moodline.plans.hashtags import approx_heavy_hashtags
from moodline.plans.scores import sampled_hourly_sentiment
from moodline.plans.terms import approx_term_authors
from moodline.plans.timelines import approx_score_quantiles
from tests.support import (
    assert_rows_equal,
    append_to_archive,
    make_post,
    query,
    record,
    make_terms,
)


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_quantiles_within_bounds(spark, archive_dir):
    exact = query(
        archive_dir,
        f"""SELECT topic, date_trunc('hour', ts), list(score ORDER BY score)
            FROM ({get_reference_sql("valid_scores")}) GROUP BY ALL""",
    )
    scores = {(topic, hour): values for topic, hour, values in exact.fetchall()}
    rows = approx_score_quantiles(spark, archive_dir).collect()
    assert len(rows) == len(scores)
    for row in rows:
        values = scores[row.topic, row.hour_start]
        assert row.n == len(values)
        for quantile, estimate in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert estimate in values
            assert bisect.bisect_left(values, estimate) <= (quantile + 0.01) * row.n + 1
            assert (
                bisect.bisect_right(values, estimate) >= (quantile - 0.01) * row.n - 1
            )


def test_quantiles_within_bounds(spark, data):
    assert_quantiles_within_bounds(spark, data)


def test_quantiles_within_bounds_for_high_volume_hour(spark, archive):
    rng = random.Random(1)
    for partition in range(4):
        values = (rng.random() ** (partition + 1) for _ in range(30_000))
        scores = [
            record("sentiment", n, value, 0, partition)
            for n, value in enumerate(values)
        ]
        append_to_archive(archive, "score_messages", scores)
    assert_quantiles_within_bounds(spark, archive)


def assert_author_counts_within_bounds(result_df, archive_dir):
    exact = query(
        archive_dir,
        f"""SELECT DISTINCT term_id, utc_day, count(*) OVER day, count(DISTINCT author_id) OVER day,
                   count(DISTINCT author_id) OVER (PARTITION BY term_id ORDER BY utc_day)
            FROM ({get_reference_sql("term_matches")}) WHERE ts IS NOT NULL
            WINDOW day AS (PARTITION BY term_id, utc_day)""",
    )
    for actual, expected in zip(
        sorted(result_df.collect()), sorted(exact.fetchall()), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_author_counts_within_bounds(spark, data):
    assert_author_counts_within_bounds(approx_term_authors(spark, data), data)


def test_author_counts_handle_high_cardinality_and_null_authors(spark, archive):
    append_to_archive(archive, "tracked_terms", make_terms("tea"))
    posts = [
        make_post(n, "tea", 86400 * (1 + n % 2), author_id=n % 45_001)
        for n in range(60_000)
    ]
    append_to_archive(
        archive, "posts", [*posts, make_post(-1, "tea", 0, author_id=None)]
    )
    result_df = approx_term_authors(spark, archive)
    assert_author_counts_within_bounds(result_df, archive)
    assert min(result_df.collect())[2:] == (1, 0, 0)


def test_cumulative_author_counts_include_previously_stored_days(
    spark, tmp_path, output
):
    for day, authors in enumerate([[1, 2], [2, 3]]):
        append_to_archive(tmp_path / str(day), "tracked_terms", make_terms("tea"))
        posts = [
            make_post(day * 10 + a, "tea", 86400 * day, author_id=a) for a in authors
        ]
        append_to_archive(tmp_path / str(day), "posts", posts)
        result_df = approx_term_authors(spark, tmp_path / str(day), output=output)
    assert_rows_equal(
        result_df.select("day_authors", "authors_so_far"), [(2, 2), (2, 3)]
    )


def assert_heavy_hitters_within_bounds(spark, archive_dir):
    exact = query(
        archive_dir,
        f"""SELECT if(compound > 0, 'positive', 'negative'), unnest(tags)
            FROM ({get_reference_sql("scored_rows")}) WHERE lang = 'en' AND abs(compound) >= 0.05""",
    ).fetchall()
    tag_counts = Counter(exact)
    totals = Counter(side for side, _ in exact)
    rows = approx_heavy_hashtags(spark, archive_dir).collect()
    required = {key for key, n in tag_counts.items() if n >= 0.005 * totals[key[0]]}
    assert required and required <= {(row.side, row.tag) for row in rows}
    for row in rows:
        assert row.n_uses == totals[row.side]
        assert tag_counts[row.side, row.tag] >= 0.004 * row.n_uses
        assert (
            abs(row.approx_uses - tag_counts[row.side, row.tag]) <= 0.001 * row.n_uses
        )


def test_heavy_hitters_within_bounds(spark, data):
    assert_heavy_hitters_within_bounds(spark, data)


def test_heavy_hitters_within_bounds_when_tags_exceed_sketch_capacity(spark, archive):
    rng = random.Random(2)
    rare_tags = (" ".join(f"#r{n}_{k}" for k in range(9)) for n in range(20_000))
    texts = (f"good #h{int(rng.expovariate(0.15))} {tags}" for tags in rare_tags)
    append_to_archive(
        archive, "posts", [make_post(n, text) for n, text in enumerate(texts)]
    )
    assert_heavy_hitters_within_bounds(spark, archive)


def test_sampled_means_within_bounds(spark, data):
    exact = query(
        data,
        f"""SELECT date_trunc('hour', ts), count(*), avg(sentiment)
            FROM ({get_reference_sql("english_posts")}) WHERE ts IS NOT NULL GROUP BY ALL""",
    )
    rows = sorted(sampled_hourly_sentiment(spark, data).collect())
    for row, (hour, n, mean) in zip(rows, sorted(exact.fetchall()), strict=True):
        assert row[:3] == (hour, n, min(n, 200))
        assert row.est_sentiment == pytest.approx(mean, abs=1e-9 if n <= 200 else 0.1)


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, archive):
    rng = random.Random(3)
    posts = [
        make_post(n, rng.choice(["good", "sad", "happy!", "meh", "bad"]))
        for n in range(2000)
    ]
    append_to_archive(archive, "posts", posts)
    baseline = sampled_hourly_sentiment(spark, archive).collect()
    append_to_archive(archive, "posts", [*reversed(posts), *[posts[0]] * 1000])
    assert_rows_equal(sampled_hourly_sentiment(spark, archive), baseline)
    assert sampled_hourly_sentiment(spark, archive, seed=1).collect() != baseline
