"""Test that table writes are idempotent and failed writes leave tables intact."""

import random
import shutil
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from moodline.sources.tables import BatchLog, KeyedTable, PartitionedTable
from tests.support import assert_rows_equal

SCHEMA = "name string, n bigint, note string"


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def with_failing_column(df):
    return df.withColumn("n", raise_error("the disk is full").cast("long"))


def remove(folders):
    assert folders
    for folder in folders:
        shutil.rmtree(folder.removeprefix("file:"))


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "a log [1]"), SCHEMA)
    assert log.read().collect() == []
    log.append(rows(spark, ("a", 1, None)), 0)
    log.append(rows(spark, ("a", 1, None)), 0)
    with pytest.raises(PySparkException):
        log.append(with_failing_column(rows(spark, ("b", 2, None))), 1)
    log.append(rows(spark, ("a", 1, None)), 1)
    assert_rows_equal(log.read(), [("a", 1, None)] * 2)


def test_ignores_files_without_success_marker(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["name"], {"n": F.sum})
    table.upsert(rows(spark, ("a", 1, None)), 0)
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    uncommitted_writer = rows(spark, ("a", 50, None)).write.options(**no_marker_options)
    uncommitted_writer.parquet(f"{output}/batch=1/from=1/attempt=interrupted")
    assert_rows_equal(table.read(), [("a", 1, None)])
    table.upsert(rows(spark, ("a", 2, None)), 1)
    assert_rows_equal(table.read(), [("a", 3, None)])


@pytest.mark.parametrize("merge_factor", [1, 2, 3])
def test_keyed_table_upserts_match_reference_dict(spark, output, merge_factor):
    table = KeyedTable(
        spark, output, SCHEMA, ["name"], {"n": F.sum}, merge_factor=merge_factor
    )
    rng, expected = random.Random(merge_factor), {}
    for batch_id in [1, 2, 3, 5, 6, 7, 8, 12]:
        previous_snapshot = list(expected.values())
        names = rng.sample(["a", "b", "c", None], 2)
        changes = [
            (name, rng.randrange(9), rng.choice([None, str(batch_id)]))
            for name in names
        ]
        for name, n, note in changes:
            expected[name] = (name, n + expected.get(name, (name, 0))[1], note)
        for _ in range(2):
            table.upsert(rows(spark, *changes), batch_id)
    remove(table.superseded())
    assert_rows_equal(table.read(), expected.values())
    assert_rows_equal(table.read(before=12), previous_snapshot)
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3


def test_keyed_table_keeps_latest_row_by_ordering_column(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["name"], newest_by=["n"])
    table.merge(rows(spark, ("a", 5, "high"), ("a", 1, "low"), ("b", 1, "low")), 0)
    table.merge(rows(spark, ("a", 3, "later"), ("b", 9, "high")), 1)
    assert_rows_equal(table.read(), [("a", 5, "high"), ("b", 9, "high")])


def test_keyed_table_drops_rows_that_sum_to_zero(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["name"], {"n": F.sum}, drop_zero="n")
    table.merge(rows(spark, ("a", 5, None), ("b", 2, None)), 0)
    table.merge(rows(spark, ("a", -5, None), ("b", -2, None), ("b", 2, None)), 1)
    assert_rows_equal(table.read(), [("b", 2, None)])


def test_partitioned_table_overwrites_only_incoming_partitions(spark, output):
    schema = "day date, n bigint"
    days = [date(2024, 2, day) for day in (27, 28, 29)]
    table = PartitionedTable(spark, output, schema, "day")
    assert table.read().collect() == []
    table.replace(
        spark.createDataFrame([(days[0], 1), (days[1], 2), (days[1], 3)], schema), "one"
    )
    table.replace(spark.createDataFrame([(days[1], 4), (days[2], 5)], schema), "two")
    with pytest.raises(PySparkException):
        table.replace(
            with_failing_column(spark.createDataFrame([(days[0], 6)], schema)), "three"
        )
    remove(table.superseded())
    assert_rows_equal(table.read(), [(days[0], 1), (days[1], 4), (days[2], 5)])
    assert table.loads() == {"one", "two"}
