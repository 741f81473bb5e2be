"""Test subscribing and publishing. Kafka coverage is limited to connector options and columns."""

from datetime import UTC

import pytest
from pyspark.sql import functions as F

from moodline.sources import files
from moodline.sources.topics import (
    FolderTopics,
    KafkaTopics,
    from_kafka,
    in_topics,
    to_kafka,
)
from moodline.streaming.runner import RunConfig
from moodline.streaming.stage_jobs import source_scores
from tests.support import at, frame, append_to_archive, record


def offsets(df):
    return sorted((row.partition_no, row.msg_offset) for row in df.collect())


def test_start_timestamp_sets_starting_offset_per_partition(spark, archive):
    partition_times = {0: [0, 10, 3, 11], 1: [1, 2]}
    rows = [
        record("sentiment", n, 1, s, p)
        for p in partition_times
        for n, s in enumerate(partition_times[p])
    ]
    append_to_archive(archive, "score_messages", [*rows, record("Sentiment", 9, 1, 20)])
    result = source_scores(spark, archive, start=at(10).replace(tzinfo=UTC))
    assert offsets(result) == [(0, 1), (0, 2), (0, 3)]


def test_latest_skips_history_but_reads_records_added_while_stopped(
    spark, archive, output
):
    append_to_archive(archive, "score_messages", [record("sentiment", 5, 1)])
    assert offsets(source_scores(spark, archive, start="latest", output=output)) == []
    append_to_archive(
        archive,
        "score_messages",
        [record("sentiment", 6, 1), record("sentiment", 0, 1, 0, 3)],
    )
    assert offsets(source_scores(spark, archive, start="latest", output=output)) == [
        (0, 6),
        (3, 0),
    ]


def test_folder_topics_are_isolated_and_offsets_increase(spark, output):
    topics = FolderTopics(spark, output)
    for batch_id, topic in [
        (0, "one"),
        (0, "one"),
        (1, "one"),
        (0, "other"),
        (0, "two"),
    ]:
        messages_df = frame(
            spark, "score_messages", [record("unused", 0, f"{topic} {batch_id}")]
        )
        topics.publish(messages_df, topic, "producer", batch_id)
    consumed_df = topics.read("one").orderBy("msg_offset")
    assert [bytes(row.msg_value) for row in consumed_df.collect()] == [
        b"one 0",
        b"one 1",
    ]
    assert topics.read("o*").count() == 3
    assert topics.read(["other", "two"]).count() == 2
    assert topics.read("unknown").count() == 0


def test_offsets_increase_across_producers(spark, output):
    producers = {name: FolderTopics(spark, output) for name in "ab"}
    for n, (name, batch_id) in enumerate([("a", 5), ("b", 0), ("a", 6), ("b", 1)]):
        messages_df = frame(spark, "score_messages", [record("unused", 0, n)])
        producers[name].publish(messages_df, "one", name, batch_id)
    consumed = sorted(
        (row.msg_offset, int(row.msg_value)) for row in producers["a"].read().collect()
    )
    assert [value for _, value in consumed] == [0, 1, 2, 3] and len(dict(consumed)) == 4


def test_uncommitted_batch_is_invisible_to_readers_and_subscribers(spark, output):
    def fail_rename(*_):
        raise OSError("the machine is gone")

    run = RunConfig.to_end(spark, output)
    consumed = []
    topics = run.topics(spark)
    messages_df = frame(spark, "score_messages", [record("unused", 0, 1)])
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(OSError):
        monkeypatch.setattr(files, "rename", fail_rename)
        topics.publish(messages_df, "one", "producer")
    assert topics.read().count() == 0
    topics.publish(messages_df, "one", "producer")
    stream = topics.subscribe("*", run.checkpoint)
    run.for_each_batch(
        stream, lambda batch_df, _: consumed.extend(batch_df.collect())
    ).awaitTermination()
    assert len(consumed) == topics.read().count() == 1


@pytest.mark.parametrize("topics", [[], "", "../up", "a*b", "a,b"])
def test_rejects_invalid_topic_names(spark, topics):
    with pytest.raises(ValueError, match="topics"):
        in_topics(topics)


def test_kafka_subscription_options(spark):
    kafka = KafkaTopics(spark, "broker.example:9092")
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "3000000",
    }
    assert kafka.source_options(["a", "b"], "latest") == common_options | {
        "subscribe": "a,b",
        "startingOffsets": "latest",
    }
    assert kafka.source_options(
        ["a.b*", "c"], at().replace(tzinfo=UTC)
    ) == common_options | {
        "subscribePattern": r"a\.b.*|c",
        "startingTimestamp": "1709078400000",
        "startingOffsetsByTimestampStrategy": "latest",
    }
    with pytest.raises(ValueError, match="zone"):
        kafka.source_options("a", at())


def test_records_round_trip_through_kafka_schema(spark):
    message = record("average", 7, 0.5, partition=2) | {
        "msg_key": b"k",
        "headers": {"n": "3"},
    }
    messages_df = frame(spark, "average_messages", [message])
    consumed_df = to_kafka(messages_df).selectExpr(
        "key",
        "value",
        "array_prepend(headers, named_struct('key', 'n', 'value', binary('stale'))) AS headers",
        "'average' AS topic",
        "2 AS partition",
        "7L AS offset",
        "timestamp'2024-02-28 01:00:00Z' AS timestamp",
    )
    assert from_kafka(consumed_df).collect() == messages_df.collect()
    external_df = consumed_df.withColumn("headers", F.slice("headers", 1, 1))
    assert from_kafka(external_df).first().ts == at(3600)
