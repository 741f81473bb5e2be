"""Test running totals, row keys and salted joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from moodline.llm.frames import salted_join, row_key, running_total
from moodline.session import default_settings
from tests.support import assert_rows_equal


def test_running_totals_span_partitions_and_reset_per_group(spark):
    group = when(col("id") % 5 < 3, "hot").when(col("id") % 5 == 3, "cold")
    df = spark.range(600).withColumns({"group": group, "value": col("id") % 7})
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for group_cols in ([], ["group"]):
            totals = running_total(df, "total", col("value"), [desc("id")], group_cols)
            expected = F.sum("value").over(
                Window.partitionBy(*group_cols).orderBy(desc("id"))
            )
            assert_rows_equal(totals, df.withColumn("total", expected).collect())


def test_only_duplicate_rows_share_a_key(odd):
    assert (
        odd.select(row_key(odd).alias("key")).dropna().distinct().count()
        == odd.count() - 1
    )


def test_rows_with_same_string_representation_have_distinct_keys(spark):
    rows = [
        (1, "null", "web", []),
        (1, None, "web", []),
        (1, "web", None, []),
        (1, "a, b", "c", []),
        (1, "a", "b, c", []),
        (1, "a", "b, c", [None]),
        (1, "a", "b, c", ["null"]),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, `a``b` string, c array<string>"
    )
    assert docs.select(row_key(docs)).distinct().count() == len(rows)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id"))
    return spark.range(0, 3000, numPartitions=12).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    right_df = spark.range(0, 4000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert_rows_equal(
        salted_join(skewed, right_df, "key", how),
        skewed.join(right_df, "key", how).collect(),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        joined_df = salted_join(skewed, spark.range(3000).toDF("key"), "key")
        key_partitions = joined_df.select(
            "key", spark_partition_id().alias("task")
        ).collect()
    assert len({row.task for row in key_partitions if row.key == 0}) > 1
