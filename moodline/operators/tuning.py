"""Performance helpers for broadcasting, salting skewed keys and avoiding recomputation."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

MAX_BROADCAST_ROWS = 500_000

# Maximum number of partitions that the rows of one key are distributed across.
_SALT_BUCKETS = 256

# The Bloom filter uses 4 KB blocks and is capped at 128 MB.
_BLOOM_BLOCK_BITS = 2**15
_BLOOM_MAX_BLOCKS = 2**15
_BLOOM_BITS_PER_KEY = 16
_BLOOM_NUM_HASHES = 3


def fits_broadcast(n_rows: int, max_rows: int | None = None) -> bool:
    """Return whether ``n_rows`` narrow rows are within the broadcast limit."""
    return n_rows <= (MAX_BROADCAST_ROWS if max_rows is None else max_rows)


def is_broadcastable(side: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether a narrow table can be broadcast. Runs a count, so materialize it first."""
    return fits_broadcast(side.count(), max_rows)


def broadcast_if_small(side: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table :func:`is_broadcastable`; otherwise return it unchanged."""
    return broadcast(side) if is_broadcastable(side, max_rows) else side


def collect_if_small(side: DataFrame, max_rows: int | None = None) -> pa.Table | None:
    """Collect a narrow table, or stop reading and return None once it exceeds the row limit."""
    max_rows = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    head = side.coalesce(1).limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate an expensive expression only once per row.

    Predicate pushdown inlines a regular column's expression into a filter once per reference.
    Spark does not do this for the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key, using salting.

    The salt is a hash of the ``spread_by`` column. Each lookup row is replicated only for the salt
    values that occur with its key. ``df`` is scanned twice.
    """
    keys = [key] if isinstance(key, str) else key
    salt_col = unique_column_name(df.join(lookup, keys), "_salt")
    salted = df.withColumn(salt_col, pmod(xxhash64(spread_by), lit(_SALT_BUCKETS)))
    replicated_lookup = salted.select(*keys, salt_col).distinct().join(lookup, keys)
    return salted.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    spread_by: str,
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Broadcast-join a small lookup table, else :func:`join_salted`. Materialize both sides first.

    ``table_rows`` is a known upper bound on the lookup table's row count, which avoids counting it.
    """
    if fits_broadcast(lookup.count() if table_rows is None else table_rows):
        return df.join(broadcast(lookup), key, how)
    return join_salted(df, lookup, key, spread_by, how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_rows: int | None = None
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it. False positives may remain.

    A small key set is broadcast directly, and a larger one as a Bloom filter of bounded size.
    """
    n_keys = keys_df.count()
    if fits_broadcast(n_keys, max_rows):
        return df.join(broadcast(keys_df.select(key)), key, "semi")
    n_blocks = min(
        n_keys * _BLOOM_BITS_PER_KEY // _BLOOM_BLOCK_BITS + 1, _BLOOM_MAX_BLOCKS
    )
    block = pmod(xxhash64(key), lit(n_blocks)).alias("_block")
    probes = [
        pmod(xxhash64(lit(n), key), lit(_BLOOM_BLOCK_BITS))
        for n in range(_BLOOM_NUM_HASHES)
    ]
    bloom_blocks = (
        keys_df.select(block, explode(array(*probes)).alias("bit"))
        .groupBy("_block")
        .agg(bitmap_construct_agg("bit").alias("_bits"))
    )
    candidates = df.select("*", block).join(broadcast(bloom_blocks), "_block")
    for bit in probes:
        byte = conv(F.hex(substring("_bits", shiftright(bit, 3) + 1, 1)), 16, 10)
        candidates = candidates.filter(getbit(byte.cast("int"), bit % 8) == 1)
    return candidates.drop("_block", "_bits")
