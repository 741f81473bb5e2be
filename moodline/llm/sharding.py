"""Balance shards by longest-processing-time scheduling (Graham, 1969).

Groups are assigned, largest first, to the least-loaded shard. The few that are large enough to
cause skew are scheduled first, in one block. The rest are hash-partitioned into blocks, each
scheduled against its share of the remaining capacity, so no task has to hold all groups.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    md5,
    pmod,
    struct,
    to_json,
    unhex,
    xxhash64,
    zeroifnull,
)

from moodline.llm.frames import doc_id, running_total, stage_with_row_ids, text_bytes
from moodline.operators.tuning import join_salted, join_lookup, unique_column_name
from moodline.session import stage


def schedule_least_loaded(
    sizes: Iterable[int], loads: Sequence[float], first: int = 0
) -> Iterator[int]:
    """Yield the least-loaded shard for each size, breaking ties in cyclic order from ``first``."""
    heap = [
        (load, (shard - first) % len(loads), shard) for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    for size in sizes:
        load, tiebreaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tiebreaker, shard))
        yield shard


def schedule_groups(
    groups: DataFrame, n_shards: int, block_size: int = 20_000
) -> DataFrame:
    """Assign a ``shard`` to each (group, size) row. Each task schedules about ``block_size`` groups.

    With a single block, this matches the sequential schedule. With multiple blocks, each increases
    the shard imbalance by less than the size of one of its smallest groups.
    """
    groups = stage(groups.select("group", "size"))
    n_groups, total_size = groups.agg(count("*"), zeroifnull(F.sum("size"))).first()
    # At most block_size groups can exceed this threshold.
    is_large = col("size") > total_size / block_size

    large_groups = stage(_schedule_blocks(groups.filter(is_large), 1, [0.0] * n_shards))
    loads = dict(large_groups.groupBy("shard").agg(F.sum("size")).collect())
    remaining_size = max(total_size - sum(loads.values()), 1)
    load_ratios = [loads.get(shard, 0) / remaining_size for shard in range(n_shards)]
    n_blocks = max(math.ceil(n_groups / block_size), 1)
    small_groups = stage(
        _schedule_blocks(groups.filter(~is_large), n_blocks, load_ratios)
    )
    return large_groups.unionByName(small_groups).select("group", "shard")


def _schedule_blocks(
    groups: DataFrame, n_blocks: int, load_ratios: Sequence[float]
) -> DataFrame:
    """Schedule each block. ``load_ratios`` is each shard's load divided by the total unassigned size."""

    def schedule_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        largest_first = [("size", "descending"), ("group", "ascending")]
        block = block.drop_columns("block").sort_by(largest_first)
        sizes = block["size"].to_pylist()
        total_size = sum(sizes)
        shards = schedule_least_loaded(
            sizes, [total_size * ratio for ratio in load_ratios], first=key[0].as_py()
        )
        return block.append_column("shard", pa.array(shards, pa.int32()))

    schema = groups.withColumn("shard", lit(None).cast("int")).schema
    bucketed = groups.withColumn("block", pmod(xxhash64("group"), lit(n_blocks)))
    return bucketed.groupBy("block").applyInArrow(schedule_block, schema)


def assign_shards(
    docs: DataFrame,
    n_shards: int = 16,
    *,
    together: Column | None = None,
    carry: Sequence[str | Column] = (),
    block_size: int = 20_000,
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping each group in one shard.

    Documents are grouped by ``together``, which defaults to their text. Returns ``doc_id``,
    ``size`` (the text's UTF-8 bytes plus a separator), ``shard``, ``slot`` (a dense 0-based index
    within the shard, contiguous per group) and the narrow pass-through columns in ``carry``.

    Null text is treated as empty, and null group values form one group. A group larger than the
    average shard size gets a dedicated shard. Duplicate rows each get a slot, and ties are broken
    deterministically by digest and id. Other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = stage_with_row_ids(
        _select_group_sizes(docs, together, struct(doc_id(), *carry).alias("carried"))
    )
    shards = _assign_group_shards(doc_sizes, n_shards, block_size)
    assigned = stage(join_salted(doc_sizes, shards, "group", spread_by="row_no"))
    sort_cols = ["group", "carried", "row_no"]
    ranked = running_total(assigned, "rank", lit(1), sort_cols, by=["shard"])
    return ranked.select("carried.*", "size", "shard", (col("rank") - 1).alias("slot"))


def write_shards(
    docs: DataFrame, path: str, n_shards: int = 16, *, together: Column | None = None
) -> None:
    """Write the shards from :func:`assign_shards` as ``shard=N`` Parquet partitions in a new ``path``.

    Any existing ``shard`` column is replaced.
    """
    group_col = unique_column_name(docs, "group")
    shards = _assign_group_shards(
        _select_group_sizes(docs, together), n_shards
    ).withColumnRenamed("group", group_col)
    keyed = docs.withColumn(group_col, _group_key(together)).drop("shard")
    assigned = join_lookup(keyed, shards, group_col, spread_by="doc_id")
    assigned.drop(group_col).write.partitionBy("shard").parquet(path)


def _group_key(together: Column | None) -> Column:
    value = (
        text_bytes() if together is None else to_json(struct(together.alias("value")))
    )
    return unhex(md5(value))


def _select_group_sizes(
    docs: DataFrame, together: Column | None, *extra_cols: Column
) -> DataFrame:
    size = length(text_bytes()).cast("long") + 1
    return docs.select(
        _group_key(together).alias("group"), size.alias("size"), *extra_cols
    )


def _assign_group_shards(
    doc_sizes: DataFrame, n_shards: int, block_size: int = 20_000
) -> DataFrame:
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    groups = doc_sizes.groupBy("group").agg(F.sum("size").alias("size"))
    return schedule_groups(groups, n_shards, block_size)
