"""End-to-end CLI tests, from JSON Lines input to the stored sentiment timeline."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from moodline import catalog, cli
from moodline.sources.topics import FolderTopics
from moodline.streaming import monitor, stages
from moodline.streaming.runner import RunConfig
from tests.support import assert_rows_equal, at, frame, append_to_archive, record


@pytest.fixture
def feed(tmp_path):
    texts = ["I love tea", "I hate tea", "tea!", "I love coffee"]
    lines = [
        json.dumps({"id": n, "lang": "en", "text": text})
        for n, text in enumerate(texts)
    ]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "0.jsonl").write_text("\n".join(lines))
    return tmp_path / "feed"


def test_run_passes_job_parameters_and_saves_result(spark, archive, output):
    append_to_archive(
        archive, "score_messages", [record("sentiment", n, n, 30 * n) for n in range(2)]
    )
    cli.main(
        [
            "run",
            "window_mean_tumbling",
            str(archive),
            "--window",
            "1m",
            "--save",
            output,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output), [("sentiment", at(0), at(60), 2, 1.0, 0.5)]
    )


def test_monitor_prints_and_stores_means(spark, feed, output, capsys):
    cli.main(f"live monitor --feed {feed} --term tea --state {output} --once".split())
    timeline_df = monitor.timeline_table(spark, RunConfig(output)).read()
    assert_rows_equal(timeline_df.select("n", "sentiment"), [(3, 0.5)])
    assert "sentiment" in capsys.readouterr().out


def test_service_pipeline_runs_end_to_end(spark, feed, tmp_path, capsys):
    services = [
        f"ingest --feed {feed} --term tea",
        "score",
        "average",
        "timeline",
        "deliver",
    ]
    for service in services:
        path_args = (
            f"--topics-folder {tmp_path}/topics --state {tmp_path}/{service.split()[0]}"
        )
        cli.main(f"live {service} {path_args} --once".split())
    timeline_df = stages.read_points(spark, RunConfig(f"{tmp_path}/timeline"))
    assert_rows_equal(timeline_df.select("sentiment"), [(0.5,)])
    assert "message" in capsys.readouterr().out


def test_deliver_prints_every_message_in_batch(spark, tmp_path, output, capsys):
    means_df = frame(
        spark, "average_messages", [record("unused", n, n) for n in range(100)]
    )
    FolderTopics(spark, f"{tmp_path}/topics").publish(means_df, "average", "producer")
    cli.main(
        f"live deliver --topics-folder {tmp_path}/topics --state {output} --once".split()
    )
    printed = [
        json.loads(line)["message"] for line in capsys.readouterr().out.splitlines()
    ]
    assert sorted(map(int, printed)) == list(range(100))


@pytest.mark.parametrize("page", ["README.md", "docs/columns.md"])
def test_every_job_is_documented(page):
    text = (Path(__file__).parent.parent / page).read_text(encoding="utf-8")
    assert [name for name in catalog.jobs() if f"| `{name}` |" not in text] == []


def test_parses_durations_and_start_positions():
    assert cli.duration("1.5h") == timedelta(minutes=90)
    assert cli.duration("250ms") == timedelta(seconds=0.25)
    assert cli.start_position("latest") == "latest"
    assert cli.start_position("2024-02-29") == datetime(2024, 2, 29, tzinfo=UTC)
    with pytest.raises(ValueError):
        cli.duration("2")
