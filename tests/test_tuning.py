"""Tests that salted joins return the same rows and columns as unsalted joins."""

from moodline.operators.tuning import join_salted
from tests.support import assert_rows_equal


def test_preserves_columns_on_both_sides_when_salt_name_collides(spark):
    left_df = spark.createDataFrame(
        [(1, n, "left") for n in range(5)], "key int, n int, _salt string"
    )
    right_df = spark.createDataFrame([(1, "right")], "key int, __salt string")
    assert_rows_equal(
        join_salted(left_df, right_df, "key", "n"),
        left_df.join(right_df, "key").collect(),
    )
