"""Tests for raw feed ingestion. All input lines, including malformed ones, are synthetic."""

import gzip
import json
import random

from moodline.operators import feed
from moodline.plans.posts import source_posts
from moodline.sources.landing import stream_feed
from moodline.sources.tables import latest_version
from moodline.streaming.monitor import replay_landed_feed, undated_lines_log
from moodline.streaming.runner import RunConfig
from tests.support import (
    assert_rows_equal,
    at,
    frame,
    append_to_archive,
    make_raw_line,
    make_status_line,
)

EXPECTED_KINDS = {
    None: "blank",
    " \t\r\n": "blank",
    "\N{NBSP}": "broken",
    "<html>busy</html>": "broken",
    "17": "broken",
    "null": "broken",
    '[{"id":1,"text":"a"}]': "broken",
    '{"id":1,"text":"a"': "broken",
    '{"id":1,"text":"a","user":{"id":2}': "broken",
    '{"id":1,"text":"a"} x': "broken",
    '{"id":1,"text":"a"}]': "broken",
    '{"id":1,"text":"a"},{"seal":"1"}': "broken",
    '{"id":1,"text":"a"}{"id":2,"text":"b"}': "broken",
    '{"id":1,"text":"a",}': "broken",
    "{'id':1,'text':'a'}": "broken",
    '{"id":1,"text":"a","x":NaN}': "broken",
    '{"id":1,"text":"a","lang":"\\q"}': "broken",
    '{"id":1,"text":"a","user":{"id":2,},"lang":"en"}': "broken",
    '{"id":1,"text":"cut at a brace }': "broken",
    '{"id":1,"text":"raw\ttab"}': "broken",
    '{"id":01,"text":"a"}': "broken",
    ' { "text" : "" , "id" : -1 }\r\n': "status",
    '{"id":1,"text":"a","seal":[1],"fault":2,"delete":{}}': "status",
    '{"user":"x","retweeted_status":[],"lang":3,"id":1,"text":"a"}': "status",
    '{"id":"1","text":"a"}': "other",
    '{"id":1.5,"text":"a"}': "other",
    '{"id":1,"text":7}': "other",
    '{"id":1,"text":null}': "other",
    '{"retweeted_status":{"id":1,"text":"a"}}': "other",
    '{"delete":{"status":{"id":1}},"limit":{}}': "delete",
    '{"delete":{"status":"gone"}}': "delete",
    '{"delete":1,"limit":{"track":"many"}}': "limit",
    '{"limit":[]}': "other",
    "{}": "other",
    "{ }": "other",
}


def test_parse_lines_classifies_payloads(spark):
    lines_df = frame(
        spark,
        "status_lines",
        [make_raw_line(n, line) for n, line in enumerate(EXPECTED_KINDS)],
    )
    assert_rows_equal(
        feed.parse_lines(lines_df).select("payload", "kind"), EXPECTED_KINDS.items()
    )


def fuzzed_line(rng):
    """Generate a status or notice JSON line with random field types and up to two text mutations."""

    def fuzz_value(valid_value):
        return rng.choice(
            [valid_value] * 12
            + [None, "", "7", 1.5, True, [], [{"id": 1}], {"id": [2]}]
        )

    fields = {
        "id": fuzz_value(1),
        "text": fuzz_value('a "b",\n😀}'),
        "lang": fuzz_value("en"),
        "user": fuzz_value({"id": fuzz_value(2), "followers_count": fuzz_value(3)}),
        "delete": fuzz_value({"status": fuzz_value({"id": fuzz_value(4)})}),
        "limit": fuzz_value({"track": fuzz_value(5)}),
        "unknown": fuzz_value({"id": 6, "text": "inner"}),
    }
    selected_fields = rng.sample(list(fields.items()), rng.randint(4, 7))
    line = json.dumps(dict(selected_fields), ensure_ascii=False)
    for _ in range(rng.choice([0, 1, 1, 2])):
        position = rng.randrange(len(line) + 1)
        inserted = rng.choice(["", *'{}[]",:\\\t0'])
        line = (
            line[:position] + inserted + line[position + rng.choice([0, 1, 1, 999]) :]
        )
    return line


def reference_parse(payload):
    """Return the kind, text, follower count and deleted ID using Python's JSON parser."""

    def get_field(expected_type, *path):
        value = parsed
        for name in path:
            value = value.get(name) if isinstance(value, dict) else None
        return value if type(value) is expected_type else None

    try:
        parsed = json.loads(payload)
    except ValueError:
        parsed = None
    kind_matches = {
        "blank": not payload.strip(),
        "broken": not isinstance(parsed, dict),
        "status": None not in (get_field(int, "id"), get_field(str, "text")),
        "delete": get_field(dict, "delete") is not None,
        "limit": get_field(dict, "limit") is not None,
        "other": True,
    }
    numeric_fields = get_field(int, "user", "followers_count"), get_field(
        int, "delete", "status", "id"
    )
    return (
        next(filter(kind_matches.get, kind_matches)),
        get_field(str, "text"),
        *numeric_fields,
    )


def test_parsing_matches_reference_parser_on_fuzzed_lines(spark):
    rng = random.Random(1)
    payloads = [fuzzed_line(rng) for _ in range(20_000)]
    lines_df = frame(
        spark,
        "status_lines",
        [make_raw_line(n, line) for n, line in enumerate(payloads)],
    )
    parsed_df = feed.parse_lines(lines_df).select(
        "payload", "kind", "text", "followers", "deleted_id"
    )
    assert_rows_equal(
        parsed_df, [(payload, *reference_parse(payload)) for payload in payloads]
    )
    statuses_df = parsed_df.filter("kind = 'status'").select("payload", "text")
    assert_rows_equal(
        feed.parse_status_texts(lines_df).select("payload", "text"),
        statuses_df.collect(),
    )


def test_invalid_fields_become_null_without_dropping_row(spark):
    valid_fields = {
        "timestamp_ms": "1709078400250",
        "user": {"id": 7, "followers_count": 8},
        "in_reply_to_status_id": 9,
        "retweeted_status": {"id": 10, "text": "inner", "lang": "fr"},
    }
    invalid_fields = {
        "lang": 3,
        "timestamp_ms": "9" * 18,
        "user": {"id": "me", "followers_count": 8},
        "in_reply_to_status_id": {"id": 9},
        "retweeted_status": 10,
    }
    lines = [
        make_status_line(1, 'é\n"😀"', **valid_fields),
        make_status_line(2, "b", **invalid_fields),
    ]
    expected = [
        (1, at(), 1, at(0.25), "en", 'é\n"😀"', 7, 8, 9, 10),
        (2, at(), 2, None, None, "b", None, 8, None, None),
    ]
    assert_rows_equal(
        feed.parse_statuses(frame(spark, "status_lines", lines)), expected
    )


def test_malformed_lines_are_quarantined(spark, archive, output):
    lines = [
        make_status_line(1, "fine"),
        make_raw_line(2, '{"id":'),
        make_raw_line(3, " "),
        make_raw_line(4, "{}"),
    ]
    append_to_archive(archive, "status_lines", lines)
    for _ in range(2):
        assert_rows_equal(
            source_posts(spark, archive, output=output).select("text"), [("fine",)]
        )
    quarantine_df = spark.read.parquet(f"{latest_version(spark, output)}/kind=broken")
    assert_rows_equal(quarantine_df.select("line_id", "payload"), [(2, '{"id":')])


def test_stream_feed_reads_plain_and_gzipped_json_lines(spark, tmp_path, output):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "a.jsonl").write_text(
        json.dumps({"id": 1, "text": "one"}) + "\n\n"
    )
    (tmp_path / "feed" / "b.jsonl.gz").write_bytes(
        gzip.compress(b'{"id":2,"text":"two"}\n')
    )
    collected_rows = []
    posts_df = feed.parse_statuses(stream_feed(spark, str(tmp_path / "feed")))
    RunConfig.to_end(spark, output).for_each_batch(
        posts_df, lambda batch_df, _: collected_rows.extend(batch_df.collect())
    ).awaitTermination()
    assert sorted(row.text for row in collected_rows) == ["one", "two"]
    assert all(row.received_at and row.line_id for row in collected_rows)


def test_replay_aggregates_posts_by_event_time(spark, archive, tmp_path, output):
    def make_json_line(**time_fields):
        return make_status_line(1, "tea", **time_fields)["payload"] + "\n"

    landing_dir = tmp_path / "feed"
    landing_dir.mkdir()
    epoch_ms_line = make_json_line(
        timestamp_ms="1709078400000", created_at="Tue Feb 27 19:25:02 +0000 2024"
    )
    created_at_line = make_json_line(
        timestamp_ms="soon", created_at="Wed Feb 28 01:10:00 +0100 2024"
    )
    for n_files, name in enumerate(["a.jsonl", "b.jsonl"], 1):
        (landing_dir / name).write_text(
            epoch_ms_line * 2
            + created_at_line
            + make_json_line(created_at="yesterday") * 3
        )
        options = {"json_lines": str(landing_dir), "term": "tea", "output": output}
        timeline_df = replay_landed_feed(spark, archive, **options)
        assert_rows_equal(
            timeline_df, [(at(2), 2 * n_files, 0.5), (at(602), n_files, 0.5)]
        )
    assert (
        undated_lines_log(spark, RunConfig(output)).read().dropna().distinct().count()
        == 6
    )
