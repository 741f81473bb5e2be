"""Tests that every job with reference SQL matches it on sample and edge-case data."""

import pytest

from moodline.catalog import get_reference_sql, jobs
from moodline.operators import tuning
from moodline.sources.schemas import TABLE_SCHEMAS
from tests.support import assert_matches_sql, append_to_archive, run_checks_concurrently

JOBS = jobs()
JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]

# Together, these jobs cover every query plan used for tables too large to broadcast.
SIZE_DEPENDENT_JOBS = """
    evaluate_scorer hashtag_clusters related_hashtags reply_thread_sentiment term_extreme_posts
    term_self_bias""".split()


def make_sql_check(spark, archive_dir):
    return lambda name: assert_matches_sql(
        JOBS[name](spark, archive_dir), name, archive_dir
    )


@pytest.fixture(scope="module")
def rows_on_awkward(request, spark, awkward):
    return run_checks_concurrently(request, make_sql_check(spark, awkward))


@pytest.fixture(scope="module")
def rows_on_sample(request, spark, sample):
    return run_checks_concurrently(request, make_sql_check(spark, sample))


@pytest.fixture(scope="module")
def rows_without_broadcasts(request, spark, awkward):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(tuning, "MAX_BROADCAST_ROWS", 0)
        return run_checks_concurrently(request, make_sql_check(spark, awkward))


@pytest.fixture(scope="module")
def rows_on_empty(request, spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        append_to_archive(archive_dir, table, [])
    return run_checks_concurrently(
        request, lambda name: len(JOBS[name](spark, archive_dir).collect())
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_data(rows_on_awkward, name):
    assert rows_on_awkward[name].result() > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(rows_on_sample, name):
    assert rows_on_sample[name].result() > 0


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_with_broadcast_disabled(rows_without_broadcasts, name):
    assert rows_without_broadcasts[name].result() > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(rows_on_empty, name):
    fixed_row_counts = {"lateness_budget": 6, "scoring_rule_effects": 5}
    assert rows_on_empty[name].result() == fixed_row_counts.get(name, 0)
