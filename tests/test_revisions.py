"""Tests that a batch with one current and one very late row needs little I/O at any history size."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from moodline.catalog import jobs
from moodline.sources.tables import KeyedTable
from moodline.streaming.revisions import AffectedRanges
from tests.support import (
    assert_matches_sql,
    at,
    append_to_archive,
    make_post,
    record,
    run_checks_concurrently,
    make_terms,
)

NOW, LATE = 40 * 3600, 10 * 3600 + 1

POSTS = [
    make_post(n, f"not happy #tag{n % 7}", seconds, reply_to=n - 1)
    for n, seconds in enumerate(range(0, NOW, 120))
]
NEW_POSTS = [
    make_post(9000 + s, "not happy #tag1", s, reply_to=(s - 1) // 120)
    for s in (LATE, NOW)
]
MEANS = [
    record("average", n, [0.1, 0.45, 0.9][n % 3], 60 * n) for n in range(NOW // 60)
]
NEW_MEANS = [record("average", 9000 + seconds, 0.7, seconds) for seconds in (LATE, NOW)]

REVISION_CASES = {
    "stream_negative_hashtags": ("posts", POSTS, NEW_POSTS),
    "stream_reply_reactions": ("posts", POSTS, NEW_POSTS),
    "stream_sentiment_alerts": ("average_messages", MEANS, NEW_MEANS),
    "stream_suppress_repeats": ("posts", POSTS, NEW_POSTS),
    "stream_term_bursts": ("posts", POSTS, NEW_POSTS),
    "stream_term_means": ("posts", POSTS, NEW_POSTS),
}


@pytest.fixture(scope="module")
def costs(request, spark, awkward, tmp_path_factory):
    """Count the state rows read per table and the total rows written by each job's second batch."""
    read_counts, original_read = {}, KeyedTable.read

    def read_and_count(table, before=None, only=None):
        df = original_read(table, before, only)
        if before is not None:
            read_counts[Path(table.path)] = df.count()
        return df

    def measure_job_io(name):
        (table, *batches), archive, output = (
            REVISION_CASES[name],
            root / name,
            root / f"{name}-output",
        )
        append_to_archive(archive, "tracked_terms", make_terms("happy"))
        for lookup_file in ("lexicon.parquet", "rule_words.parquet"):
            (archive / lookup_file).symlink_to(Path(awkward) / lookup_file)
        for rows in batches:
            append_to_archive(archive, table, rows)
            result_df = jobs()[name](spark, archive, output=str(output))
        assert_matches_sql(result_df, name, archive)
        written_files = output.glob("*/batch=1/**/*.parquet")
        job_read_counts = {
            path.name: n
            for path, n in list(read_counts.items())
            if path.parent == output
        }
        return job_read_counts, sum(
            pq.read_metadata(file).num_rows for file in written_files
        )

    root = tmp_path_factory.mktemp("revised")
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(KeyedTable, "read", read_and_count)
        return run_checks_concurrently(request, measure_job_io)


@pytest.mark.parametrize("name", REVISION_CASES)
def test_late_row_reads_and_writes_only_affected_state(costs, name):
    read_counts, n_written = costs[name].result()
    # The alerts job reads one summary row per minute from the late record's event time onward.
    assert read_counts.pop("minutes", 0) <= (NOW - LATE) / 60 + 3
    assert sum(read_counts.values()) <= 60 and 0 < n_written <= 45


def test_affected_ranges_are_capped_and_exclude_widest_gaps(spark):
    def make_hours_df(hour_offsets):
        return spark.createDataFrame(
            [(at(hours=n),) for n in hour_offsets], "ts timestamp"
        )

    affected_ranges = AffectedRanges(make_hours_df([*range(0, 60, 2), 500]), "ts")
    covered_df = make_hours_df(range(600)).filter(
        affected_ranges.meets(col("ts"), col("ts"))
    )
    assert (
        make_hours_df([*range(0, 60, 2), 500]).subtract(covered_df).isEmpty()
        and covered_df.count() == 50
    )


def test_segments_are_sorted_by_time_across_files(spark, output):
    times = [(at(n),) for n in random.Random(1).sample(range(500), 500)]
    table = KeyedTable(spark, output, "ts timestamp", ["ts"], merge_factor=2, time="ts")
    for batch_id in range(2):
        table.upsert(spark.createDataFrame(times[batch_id::2], table.schema), batch_id)
    files = sorted(Path(output).glob("batch=1/**/*.parquet"))
    stored_times = [
        ts for file in files for ts in pq.ParquetFile(file).read()["ts"].to_pylist()
    ]
    assert stored_times == sorted(stored_times) and len(stored_times) == 500


def test_alerts_match_reference_sql_after_each_late_batch(spark, archive, output):
    rng, offsets = random.Random(2), iter(range(1000))
    for batch_size in [60, 3, 1, 4, 2, 3]:
        values = rng.choices([0.1, 0.3, 0.45, 0.45, 0.9], k=batch_size)
        points = [
            record("average", next(offsets), v, 30 * rng.randrange(50)) for v in values
        ]
        append_to_archive(archive, "average_messages", points)
        alerts_df = jobs()["stream_sentiment_alerts"](spark, archive, output=output)
        assert_matches_sql(alerts_df, "stream_sentiment_alerts", archive)
