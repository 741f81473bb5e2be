"""Test that each window is published and charted once, with late scores counted on arrival."""

from datetime import timedelta

import pytest

from moodline.operators.records import read_means
from moodline.operators.windows import Windows
from moodline.sources import files
from moodline.sources.archive import Archive
from moodline.sources.topics import FolderTopics
from moodline.streaming.runner import RunConfig
from moodline.streaming.slides import (
    SlidePublisher,
    publish_once_per_slide,
    slide_points_log,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    append_to_archive,
    record,
)


def scores(*rows):
    return [record("sentiment", *row) for row in rows]


def test_window_waits_for_all_active_partitions(spark, archive, output):
    run = RunConfig.to_end(spark, output)

    def append_and_publish(*rows):
        append_to_archive(archive, "score_messages", scores(*rows))
        stream = (
            Archive(spark, archive).log("score_messages").subscribe("*", run.checkpoint)
        )
        publisher = SlidePublisher(spark, run.topics(spark), run, "average", Windows())
        publisher.start(stream, in_order=True).awaitTermination()
        return read_means(run.topics(spark).read()).select(
            "window_start", "n", "avg_sentiment"
        )

    assert_rows_equal(
        append_and_publish((0, 1, 0, 0), (1, "abc", 2, 0), (0, 0, 1, 1)), []
    )
    late_and_duplicate_rows = (2, 0.25, 0, 0), (0, 0, 1, 1)
    assert_rows_equal(
        append_and_publish(*late_and_duplicate_rows, (1, 0.75, 3, 1)), [(at(0), 2, 0.5)]
    )
    assert_rows_equal(
        append_and_publish((3, 1, 600, 0)), [(at(0), 2, 0.5), (at(2), 2, 0.5)]
    )
    assert_rows_equal(slide_points_log(spark, run).read(), [(at(2), 0.5), (at(4), 0.5)])


def test_result_is_independent_of_file_order_and_batching(spark, archive, monkeypatch):
    monkeypatch.setattr(files, "_BATCH_BYTES_PER_CORE", 1)
    for rows in [[(5, 1, 0), (9, 0.5, 60)], [(1, 0, 30), (5, 1, 0)], [(0, 1, 3, 1)]]:
        append_to_archive(archive, "score_messages", scores(*rows))
    means = publish_once_per_slide(spark, archive)
    assert assert_matches_sql(means, "publish_once_per_slide", archive) == 3


def test_crash_at_end_of_input_causes_no_data_loss_or_duplicate_windows(
    spark, archive, output
):
    original_publish = FolderTopics.publish
    options = {"window": timedelta(seconds=4), "output": output}
    options["slide"] = timedelta(seconds=2)

    def publish_and_crash(*args):
        original_publish(*args)
        raise OSError("the machine is gone")

    append_to_archive(archive, "score_messages", scores((0, 1, 0)))
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(OSError):
        monkeypatch.setattr(FolderTopics, "publish", publish_and_crash)
        publish_once_per_slide(spark, archive, **options)
    append_to_archive(archive, "score_messages", scores((0, 1, 0), (1, 0, 1)))
    for _ in range(2):
        means = publish_once_per_slide(spark, archive, **options)
    expected = [(at(2), 1.0), (at(4), 1.0), (at(6), 0.0), (at(8), 0.0)]
    assert_rows_equal(means.select("window_end", "avg_sentiment"), expected)
    assert_rows_equal(slide_points_log(spark, RunConfig(output)).read(), expected)
