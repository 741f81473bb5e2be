"""Tests that batch jobs with persisted tables are safe to rerun after new data or a failure."""

from datetime import date
from pathlib import Path

import pytest

from moodline.plans import backfill, scores
from moodline.sources.lexicons import read_lexicon
from moodline.sources.tables import PartitionedTable
from moodline.sources.topics import FolderTopics
from tests import brute_force
from tests.support import (
    LEXICON,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_edit,
    append_to_archive,
    make_post,
    record,
)

SECONDS_PER_DAY = 86400


def test_backfill_overwrites_only_affected_date_partitions(spark, archive, output):
    posts = [
        make_post(1, "tea", SECONDS_PER_DAY - 1),
        make_post(2, "tea", SECONDS_PER_DAY),
        make_post(3, "happy", SECONDS_PER_DAY + 10),
    ]
    append_to_archive(archive, "posts", [*posts, make_post(4, "happy", ts=None)])
    backfill.backfill_timeline(spark, archive, term="tea", output=output)
    for _ in range(2):
        timeline_df = backfill.backfill_timeline(spark, archive, output=output)
    expected = [
        (at(SECONDS_PER_DAY), date(2024, 2, 28), 1, 0.5),
        (
            at(SECONDS_PER_DAY + 12),
            date(2024, 2, 29),
            1,
            brute_force.sentiment("happy"),
        ),
    ]
    assert_rows_equal(timeline_df, expected)
    assert_rows_equal(
        backfill.undated_posts(spark, output).read().select("post_id"), [(4,)]
    )


def test_upsert_recovers_from_failure_and_is_idempotent(spark, archive, output):
    append_to_archive(
        archive,
        "posts",
        [
            make_post(n, "happy", 0, received_at=at(n * SECONDS_PER_DAY))
            for n in range(3)
        ],
    )
    original_replace = PartitionedTable.replace

    def fail_on_second_load(table, rows, load):
        if table.loads():
            raise OSError("the machine is gone")
        original_replace(table, rows, load)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(OSError):
        monkeypatch.setattr(PartitionedTable, "replace", fail_on_second_load)
        backfill.upsert_late_posts(spark, archive, output=output)
    backfill.upsert_late_posts(spark, archive, output=output)

    late_posts = [
        make_post(8, "not happy", 1, received_at=at(5 * SECONDS_PER_DAY)),
        make_post(9, "happy", 5 * SECONDS_PER_DAY),
    ]
    append_to_archive(archive, "posts", late_posts)
    for _ in range(2):
        result_df = backfill.upsert_late_posts(spark, archive, output=output)
    assert_matches_sql(result_df, "upsert_late_posts", archive)
    assert_rows_equal(result_df.select("n", "n_loads"), [(4, 4), (1, 1)])


def test_lexicon_edits_are_versioned_and_idempotent(spark, archive, output):
    append_to_archive(
        archive,
        "posts",
        [
            make_post(1, "good"),
            make_post(2, "sad"),
            make_post(3, "(wow)"),
            make_post(4, None),
        ],
    )
    edits = [
        (1, 5, "wow", 2.0),
        (2, 0, "wow", -3.0),
        (3, 0, "sad", 1.0),
        (4, 0, "sad", None),
    ]
    columns = "edit_id", "edited_at", "token", "valence"
    append_to_archive(
        archive,
        "lexicon_edits",
        [dict(zip(columns, (n, at(s), t, v))) for n, s, t, v in edits],
    )
    for _ in range(2):
        changed_df = scores.rescore_after_lexicon_edits(spark, archive, output=output)
        assert_rows_equal(changed_df.select("post_id"), [(2,), (3,)])
        expected = [
            (1, brute_force.squeeze(1.9)),
            (2, 0.0),
            (3, brute_force.squeeze(2.0)),
        ]
        assert_rows_equal(scores.score_table(spark, output).read(), expected)
    expected_lexicon = {
        token: value for token, value in LEXICON.items() if token != "sad"
    } | {"wow": 2.0}
    assert_rows_equal(
        read_lexicon(spark, f"{output}/lexicon"), expected_lexicon.items()
    )


def stored_files(output):
    return set(Path(output).rglob("*"))


def test_upsert_reprocesses_loaded_day_without_double_counting(spark, archive, output):
    append_to_archive(
        archive,
        "posts",
        [make_post(1, "happy"), make_post(2, "happy", received_at=at(SECONDS_PER_DAY))],
    )
    backfill.upsert_late_posts(spark, archive, output=output)
    append_to_archive(
        archive, "posts", [make_post(3, "not happy", 1), make_post(4, "happy", 50)]
    )
    result_df = backfill.upsert_late_posts(spark, archive, output=output)
    assert_matches_sql(result_df, "upsert_late_posts", archive)
    assert_rows_equal(result_df.select("n", "n_loads"), [(3, 2), (1, 1)])
    files_before = stored_files(output)
    backfill.upsert_late_posts(spark, archive, output=output)
    assert stored_files(output) == files_before


def test_incremental_rescore_matches_full_recompute(spark, archive, output):
    append_to_archive(archive, "posts", [make_post(1, "good"), make_post(2, "sad")])
    append_to_archive(archive, "lexicon_edits", [make_edit(1, "good", 1.0)])
    scores.rescore_after_lexicon_edits(spark, archive, output=output)
    append_to_archive(archive, "posts", [make_post(3, "good"), make_post(4, "bad")])
    append_to_archive(archive, "lexicon_edits", [make_edit(2, "sad", -1.0)])
    changed_df = scores.rescore_after_lexicon_edits(spark, archive, output=output)
    assert assert_matches_sql(changed_df, "rescore_after_lexicon_edits", archive) == 3
    expected = enumerate(map(brute_force.squeeze, [1.0, -1.0, 1.0, -1.9]), 1)
    assert_rows_equal(scores.score_table(spark, output).read(), expected)
    files_before = stored_files(output)
    scores.rescore_after_lexicon_edits(spark, archive, output=output)
    assert stored_files(output) == files_before


@pytest.mark.parametrize("refill", [backfill.sink_text, backfill.sink_scores])
def test_backfill_publishes_only_missing_posts(spark, archive, output, refill):
    for batch in [
        [make_post(1, "happy é")],
        [],
        [make_post(1, "happy é"), make_post(2, "not happy")],
    ]:
        append_to_archive(archive, "posts", batch)
        assert_matches_sql(
            refill(spark, archive, output=output), refill.__name__, archive
        )


def test_second_backfill_supersedes_earlier_means(spark, archive, output):
    first_batch = [record("sentiment", n, 0.1, 2 * n) for n in range(40)]
    for batch in [
        first_batch,
        [record("sentiment", 40 + n, 1, 4 * n) for n in range(20)],
        [],
    ]:
        append_to_archive(archive, "score_messages", batch)
        means_df = backfill.sink_averages(spark, archive, output=output)
        assert_matches_sql(means_df, "sink_averages", archive)
    published = (
        FolderTopics(spark, output)
        .read()
        .select("partition_no", "msg_offset")
        .collect()
    )
    assert len(published) == len(set(published)) == 60
