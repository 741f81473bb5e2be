"""Test that streaming results are independent of input batching, ordering and restarts."""

import random
import shutil
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodline.catalog import jobs
from moodline.operators import tuning
from moodline.operators.windows import Windows
from moodline.sources import files
from moodline.sources.archive import Archive
from moodline.sources.tables import BatchLog, KeyedTable
from moodline.streaming import averages, lateness, monitor, restarts, stage_jobs, stages
from moodline.streaming.runner import RunConfig, to_batch_callback
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    append_to_archive,
    make_post,
    make_raw_line,
    record,
    run_checks_concurrently,
    make_status_line,
    make_terms,
)

JOBS = jobs()

# Maps each resumable job to its streaming source table.
STREAMING_JOB_INPUTS = {
    "ingest_tracked_posts": "status_lines",
    "monitor_term_sentiment": "status_lines",
    "sink_callback": "status_lines",
    "monitor_through_topics": "status_lines",
    "replay_landed_feed": "status_lines",
    "stream_checkpoint": "status_lines",
    "archive_statuses": "status_lines",
    "score_text_topic": "text_messages",
    "publish_rolling_average": "score_messages",
    "resume_rolling_average": "score_messages",
    "stream_microbatch": "score_messages",
    "window_mean_sliding": "score_messages",
    "stream_dedup_redeliveries": "score_messages",
    "deliver_averages": "average_messages",
    "append_timeline": "average_messages",
    "stream_latest_average": "average_messages",
    "stream_sentiment_alerts": "average_messages",
    "stream_term_means": "posts",
    "stream_late_routing": "posts",
    "stream_suppress_repeats": "posts",
    "stream_term_bursts": "posts",
    "stream_reply_reactions": "posts",
    "stream_negative_hashtags": "posts",
}

SCORING_JOBS = """
    monitor_term_sentiment sink_callback stream_checkpoint stream_term_means stream_term_bursts
    stream_suppress_repeats stream_reply_reactions""".split()


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward, tmp_path_factory):
    """Run each job on three chunks of shuffled input, with restarts and one injected failure.

    The failure occurs after a batch is written but before it is committed to the checkpoint.
    """
    failing_outputs = set()
    original_for_each_batch = RunConfig.for_each_batch

    def for_each_batch(run, stream_df, handler, mode="append"):
        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            if run.folder.startswith(tuple(failing_outputs)):
                raise OSError("the machine is gone")

        return original_for_each_batch(run, stream_df, handle_and_crash, mode)

    def check_job(name):
        table = STREAMING_JOB_INPUTS[name]
        archive = root / name
        output = f"{root}/{name}-output"
        shutil.copytree(
            awkward, archive, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        rows = pq.read_table(Path(awkward) / f"{table}.parquet").to_pylist()
        random.Random(name).shuffle(rows)
        run_job = partial(JOBS[name], spark, archive, output=output)

        append_to_archive(archive, table, rows[0::3])
        run_job()
        append_to_archive(archive, table, rows[1::3])
        # append_timeline uses Spark's built-in file sink, which has no hook for fault injection.
        if name != "append_timeline":
            failing_outputs.add(output)
            with pytest.raises(StreamingQueryException, match="the machine is gone"):
                run_job()
            failing_outputs.remove(output)
        append_to_archive(archive, table, rows[2::3])
        return assert_matches_sql(run_job(), name, archive)

    root = tmp_path_factory.mktemp("interrupted")
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(RunConfig, "for_each_batch", for_each_batch)
        return run_checks_concurrently(request, check_job)


@pytest.fixture(scope="module")
def runs_with_a_grown_lexicon(request, spark, awkward, tmp_path_factory):
    """Run each job on half its input, then on the rest with the broadcast row limit set to zero."""

    def run_half(half_index, name):
        table = STREAMING_JOB_INPUTS[name]
        archive = root / name
        if not half_index:
            shutil.copytree(
                awkward, archive, ignore=shutil.ignore_patterns(f"{table}.parquet")
            )
        append_to_archive(
            archive,
            table,
            pq.read_table(Path(awkward) / f"{table}.parquet").to_pylist()[
                half_index::2
            ],
        )
        result_df = JOBS[name](spark, archive, output=f"{root}/{name}-output")
        return assert_matches_sql(result_df, name, archive)

    root = tmp_path_factory.mktemp("grown")
    first_half_results = run_checks_concurrently(request, partial(run_half, 0))
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(tuning, "MAX_BROADCAST_ROWS", 0)
        return first_half_results, run_checks_concurrently(
            request, partial(run_half, 1)
        )


def check_incremental_batches(spark, archive, output, name, batches):
    """Append each batch, rerun the job and compare its result with the reference SQL."""
    for rows in batches:
        append_to_archive(archive, STREAMING_JOB_INPUTS[name], rows)
        result_df = JOBS[name](spark, archive, output=output)
        assert_matches_sql(result_df, name, archive)
    return result_df


def test_late_post_merges_two_bursts(spark, archive, output):
    append_to_archive(archive, "tracked_terms", make_terms("tea"))
    initial_posts = [
        make_post(n, "good tea", s)
        for n, s in enumerate([0, 1, 2, 62, 63, 64, 500, 501, 502])
    ]
    batches = [initial_posts, [make_post(20, "bad tea", 32), initial_posts[0]], []]
    bursts_df = check_incremental_batches(
        spark, archive, output, "stream_term_bursts", batches
    )
    assert_rows_equal(bursts_df.select("first_ts", "n"), [(at(0), 7), (at(500), 3)])


def test_late_points_split_and_add_alerts(spark, archive, output):
    def points(**by_second):
        return [
            record("average", int(s[1:]), v, int(s[1:])) for s, v in by_second.items()
        ]

    batches = [
        points(s10=0.1, s20=0.9, s30=0.4, s40=0.3),
        points(s60=0.45, s70=0.2),
        points(s50=0.5),
        points(s1=0.0, s2=1.0),
        points(s80=0.5),
    ]
    alerts_df = check_incremental_batches(
        spark, archive, output, "stream_sentiment_alerts", batches
    )
    expected = [
        (1, at(1), at(2)),
        (2, at(10), at(20)),
        (3, at(40), at(50)),
        (4, at(70), at(80)),
    ]
    assert_rows_equal(alerts_df.select("alert_no", "opened_at", "closed_at"), expected)


def test_late_post_reclassifies_fresh_post_as_repeat(spark, archive, output):
    batches = [
        [make_post(1, "happy", 59), make_post(2, "happy", 1259)],
        [make_post(3, "happy", 659)],
    ]
    minute_counts_df = check_incremental_batches(
        spark, archive, output, "stream_suppress_repeats", batches
    )
    assert_rows_equal(
        minute_counts_df.select("n_fresh", "n_repeats"), [(1, 0), (0, 1), (0, 1)]
    )


def test_reply_joins_late_arriving_parent(spark, archive, output):
    replies = [
        make_post(2, "bad", 600, reply_to=1),
        make_post(3, "bad", 600.000001, reply_to=1),
    ]
    batches = [replies, [make_post(1, "good", 0)], replies]
    reactions_df = check_incremental_batches(
        spark, archive, output, "stream_reply_reactions", batches
    )
    assert_rows_equal(
        reactions_df.select("post_id", "delay_seconds", "opposed"), [(2, 600.0, True)]
    )


def test_late_post_updates_only_affected_leaderboards(spark, archive, output):
    initial_posts = [make_post(n, "bad #rain", n * 900) for n in range(12)]
    batches = [initial_posts, [make_post(20 + n, "sad #fog", 4500) for n in range(9)]]
    leaderboards_df = check_incremental_batches(
        spark, archive, output, "stream_negative_hashtags", batches
    )
    assert leaderboards_df.filter("tag = 'fog' AND place = 1").count() == 4


def test_redelivery_does_not_restore_deleted_post(spark, archive, output):
    deletion = make_raw_line(3, '{"delete":{"status":{"id":1}}}')
    redelivery = make_status_line(4, "a", 9, id=1)
    batches = [
        [make_status_line(1, "a"), make_status_line(2, "b")],
        [deletion],
        [redelivery],
    ]
    stored_df = check_incremental_batches(
        spark, archive, output, "archive_statuses", batches
    )
    assert_rows_equal(stored_df.select("post_id"), [(2,)])


def test_late_posts_are_routed_to_side_output(spark, archive, output):
    posts = [
        make_post(n, "happy", 1, received_at=at(s))
        for n, s in enumerate([0, 12, 12.000001])
    ]
    append_to_archive(archive, "posts", [*posts, posts[2]])
    result_df = lateness.stream_late_routing(spark, archive, output=output)
    assert_rows_equal(result_df, [(at(0), at(2), 2, 2, brute_force.sentiment("happy"))])
    assert_rows_equal(
        lateness.routed_windows_table(spark, RunConfig(output)).read(),
        result_df.collect(),
    )
    late_posts_df = lateness.late_posts_log(spark, RunConfig(output)).read()
    assert_rows_equal(late_posts_df.select("post_id", "text"), [(2, "happy")] * 2)


def test_restart_reads_only_unprocessed_input(spark, archive, output):
    for part in range(2):
        append_to_archive(
            archive,
            "score_messages",
            [record("sentiment", part * 5 + n, part) for n in range(5)],
        )
    run = RunConfig.to_end(spark, output)
    records_df = restarts.read_backlog(
        Archive(spark, archive), "score_messages", run, n_batches=2
    )
    start_query = partial(averages.start_window_means, records_df)

    restarts.run_one_batch(start_query, run)
    assert averages.means_table(spark, run).read().first().n == 5
    query = start_query(run)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [5]
    assert_rows_equal(
        averages.means_table(spark, run).read(), [(at(0), at(2), 10, 5.0, 0.5)]
    )


def test_backlog_batch_size_is_bounded(spark, archive, output, monkeypatch):
    monkeypatch.setattr(files, "_BATCH_BYTES_PER_CORE", 1)
    for part in range(6):
        append_to_archive(archive, "score_messages", [record("sentiment", part, 1)])
    run = RunConfig.to_end(spark, output)
    batch_sizes = []
    records_df = restarts.read_score_backlog(Archive(spark, archive), run, n_batches=2)
    run.for_each_batch(
        records_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert batch_sizes == [1] * 6


def test_max_delay_bounds_state(spark, archive, output):
    run = RunConfig.to_end(spark, output)
    windows = Windows(max_delay=timedelta(seconds=10))
    for offset, seconds in enumerate([0, 100, 1, 95]):
        append_to_archive(
            archive, "score_messages", [record("sentiment", offset, 1, seconds)]
        )
        records_df = (
            Archive(spark, archive).log("score_messages").subscribe("*", run.checkpoint)
        )
        query = averages.start_window_means(records_df, run, windows)
        query.awaitTermination()
    stored_df = averages.means_table(spark, run).read()
    assert_rows_equal(
        stored_df.select("window_start", "n"), [(at(0), 1), (at(94), 1), (at(100), 1)]
    )


def test_final_means_are_published_once_when_their_window_closes(
    spark, archive, output
):
    run = RunConfig.to_end(spark, output)
    windows = Windows(max_delay=timedelta(seconds=10))
    source = Archive(spark, archive).log("score_messages")
    sink = run.topics(spark)
    for offset, (score, seconds) in enumerate([(1, 0), (0, 1), (1, 100)]):
        append_to_archive(
            archive, "score_messages", [record("sentiment", offset, score, seconds)]
        )
        query = stages.start_averaging(
            source, sink, run, windows=windows, final_only=True
        )
        query.awaitTermination()
    assert_rows_equal(sink.read("average").select("ts", "msg_value"), [(at(2), b"0.5")])
    with pytest.raises(ValueError, match="max_delay"):
        stages.start_averaging(source, sink, run, final_only=True)


def test_redeliveries_are_deduplicated_within_max_delay(spark, archive, output):
    run = RunConfig.to_end(spark, output)
    windows = Windows(max_delay=timedelta(seconds=10))
    for _ in range(2):
        append_to_archive(
            archive,
            "score_messages",
            [record("sentiment", n, 1, n * 100) for n in range(2)],
        )
        records_df = (
            Archive(spark, archive).log("score_messages").subscribe("*", run.checkpoint)
        )
        averages.start_exact_totals(records_df, run, windows).awaitTermination()
    assert_rows_equal(
        averages.exact_totals_table(spark, run).read().select("n"), [(1,), (1,)]
    )


def test_processing_time_windows_advance_and_ignore_event_time(spark, archive):
    scores = [
        record("sentiment", n, v, n * 86400)
        for n, v in enumerate([0.25, "abc", 1] * 20)
    ]
    append_to_archive(archive, "score_messages", scores)
    start_time = datetime.now()
    means = stage_jobs.wall_clock_rolling_average(spark, archive).collect()
    assert len({mean.window_start for mean in means}) == len(means) >= 3
    assert sum(mean.n for mean in means) == 40
    assert sum(mean.n * mean.avg_sentiment for mean in means) == pytest.approx(25)
    for mean in means:
        assert start_time < mean.window_end == mean.window_start + timedelta(seconds=2)
        assert mean.window_start <= datetime.now() and mean.msg_key == "average"


def test_monitor_accepts_custom_term_language_and_windows(spark, archive):
    lines = [
        make_status_line(1, "good tea", 1, lang="fr"),
        make_status_line(2, "bad tea", 1),
    ]
    append_to_archive(archive, "status_lines", lines)
    window_options = {"window": timedelta(seconds=4), "slide": timedelta(seconds=2)}
    timeline_df = monitor.monitor_term_sentiment(
        spark, archive, term="TEA", language="fr", **window_options
    )
    assert_rows_equal(
        timeline_df, [(at(end), 1, brute_force.sentiment("good")) for end in (2, 4)]
    )


def test_ingest_uses_configured_charset_and_topic(spark, archive):
    append_to_archive(archive, "status_lines", [make_status_line(1, "happy é")])
    topic_df = stage_jobs.ingest_tracked_posts(
        spark, archive, topic="raw", charset="utf-16le"
    )
    assert_rows_equal(topic_df, [(1, "raw", at(), None, "happy é".encode("utf-16le"))])


def test_callback_error_fails_job_and_restart_replays_records(spark, archive, output):
    append_to_archive(
        archive,
        "average_messages",
        [record("average", 0, "0.5"), record("average", 1, "abc")],
    )
    source = Archive(spark, archive).log("average_messages")
    run = RunConfig.to_end(spark, output)
    char_count = spark.sparkContext.accumulator(0)

    with pytest.raises(StreamingQueryException, match="could not convert"):
        stages.start_delivery(
            source, to_batch_callback(lambda r: float(r.message)), run
        ).awaitTermination()
    count_chars = to_batch_callback(lambda row: char_count.add(len(row.message)))
    stages.start_delivery(source, count_chars, run).awaitTermination()
    assert char_count.value == 6


@pytest.mark.parametrize(
    ("name", "table"), [("score_text_topic", BatchLog), ("sink_callback", KeyedTable)]
)
def test_write_error_fails_job_without_data_loss(spark, awkward, output, name, table):
    def fail_write(*_):
        raise OSError("the disk is full")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            table, "append" if table is BatchLog else "upsert", fail_write
        )
        with pytest.raises(StreamingQueryException, match="the disk is full"):
            JOBS[name](spark, awkward, output=output)
    assert_matches_sql(JOBS[name](spark, awkward, output=output), name, awkward)
