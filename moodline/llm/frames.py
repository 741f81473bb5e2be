"""DataFrame helpers for documents: row keys, skew-resistant joins and distributed running totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from moodline.operators.tuning import unique_column_name
from moodline.session import stage

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

# Keys are counted per hash bucket. A bucket with more than 1/_SALT_BUCKETS of the rows is salted.
_BUCKETS = 2**14
_SALT_BUCKETS = 2**10


def limit_arrow_batch_size(docs: DataFrame) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With documents it costs each task several hundred megabytes
    of off-heap memory. The setting is not restored because it is only read at execution time.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key(docs: DataFrame) -> Column:
    """Build a short, non-null row key from ``doc_id`` and a hash of all columns.

    Used to join results computed on narrow rows back to documents with duplicate or null ids.
    """
    hash_inputs = []
    for field in docs.schema:
        value = col("`" + field.name.replace("`", "``") + "`")
        # xxhash64 skips nulls and does not support maps or variants.
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        hash_inputs += [value.isNull(), to_json(value) if is_nested else value]
    return concat_ws(":", F.hex(xxhash64(*hash_inputs)), "doc_id")


def stage_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame with a unique ``row_no``, so duplicate rows can be salted."""
    return stage(df.withColumn("row_no", monotonically_increasing_id()))


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a large lookup table with unique keys.

    Rows in skewed buckets are salted by their input partition id. Unlike a column-based salt, this
    also distributes identical rows. Only the lookup rows in skewed buckets are replicated. The
    keys of ``df`` are read twice, and each side is shuffled once.
    """
    bucket_col, n_salts_col, salt_col = (
        unique_column_name(df, name) for name in ("_bucket", "_n_salts", "_salt")
    )
    bucket_id = pmod(xxhash64(key), lit(_BUCKETS))
    bucket_counts = stage(df.groupBy(bucket_id.alias(bucket_col)).count())
    rows_per_salt = (
        bucket_counts.agg(zeroifnull(F.sum("count"))).first()[0] // _SALT_BUCKETS + 1
    )
    n_salts = ceil(col("count") / rows_per_salt).cast("int")
    skewed = bucket_counts.filter(n_salts > 1).select(
        bucket_col, n_salts.alias(n_salts_col)
    )

    def add_salt(side: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        # Safe to broadcast: fewer than _SALT_BUCKETS buckets can be skewed.
        bucketed = side.withColumn(bucket_col, bucket_id).join(
            broadcast(skewed), bucket_col, "left"
        )
        return bucketed.withColumn(
            salt_col, salt_fn(coalesce(n_salts_col, lit(1)))
        ).drop(bucket_col, n_salts_col)

    salted = add_salt(df, lambda n: spark_partition_id() % n)
    replicated = add_salt(lookup, lambda n: explode(sequence(lit(0), n - 1)))
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of an integer ``value`` within each ``by`` group.

    Rows are range-partitioned, so even a single group is distributed across all tasks. Each
    partition then needs one offset: the total of its first group in the preceding partitions.
    The input is read twice, so it should be narrow and materialized.
    """
    partitioned = df.withColumn("_value", value.cast("long")).repartitionByRange(
        *by, *order_by
    )
    partitioned = stage(
        partitioned.withColumn("_cell", struct(spark_partition_id().alias("part"), *by))
    )

    preceding_partitions = (
        Window.partitionBy(col("_cell").withField("part", lit(0)))
        .orderBy("_cell.part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_cell")
        .agg(F.sum("_value").alias("total"))
        .select("_cell", F.sum("total").over(preceding_partitions).alias("_carry"))
        .filter(col("_carry").isNotNull())
    )
    running_window = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # At most one row per partition is broadcast.
    return (
        partitioned.join(broadcast(offsets), "_cell", "left")
        .withColumn(
            output_col, F.sum("_value").over(running_window) + zeroifnull("_carry")
        )
        .drop("_cell", "_value", "_carry")
    )
