"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is written to shared storage, so losing an executor costs part of one iteration.
High-degree nodes are aggregated map-side before a shuffle, and their joins are broadcast or salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from moodline.operators.tuning import join_lookup
from moodline.session import materialize, stage


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node's ``root`` and ``depth`` from (node, parent) edges.

    A root is a parent that never appears as a node. Nodes that never reach a root are dropped.
    Pointer jumping doubles the distance per iteration, so a 1,000-edge chain takes ten iterations.
    """
    edges = stage(edges)
    n_nodes = edges.count()
    node_lookup = edges.select(col("node").alias("parent"), lit(True).alias("is_node"))
    state = stage(
        join_lookup(edges, node_lookup, "parent", "node", "left", n_nodes).select(
            "node",
            col("parent").alias("ancestor"),
            lit(1).cast("long").alias("depth"),
            col("is_node").isNull().alias("at_root"),
        )
    )
    resolved = state.filter("at_root")
    # Stop when an iteration resolves all remaining nodes, or none (only cycles remain).
    while state.agg(bool_or("at_root") & ~bool_and("at_root")).first()[0]:
        unresolved = state.filter(~col("at_root"))
        ancestors = resolved.unionByName(unresolved).toDF(
            "ancestor", "further", "more_depth", "at_root"
        )
        state = stage(
            join_lookup(
                unresolved.drop("at_root"),
                ancestors,
                "ancestor",
                "node",
                table_rows=n_nodes,
            ).select(
                "node",
                col("further").alias("ancestor"),
                (col("depth") + col("more_depth")).alias("depth"),
                "at_root",
            )
        )
        resolved = resolved.unionByName(state.filter("at_root"))
    return resolved.select("node", col("ancestor").alias("root"), "depth")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (a, b) with its ``component`` representative.

    Each iteration ranks the nodes pseudo-randomly, assigns every node the lowest-ranked leader
    among itself and its neighbours, and contracts the edges. Any graph shrinks by a constant
    factor in expectation, so the number of iterations is logarithmic even for long chains.
    """
    contractions: list[tuple[DataFrame, int]] = []
    edges = stage(edges.select("a", "b"))
    while not contractions or not edges.isEmpty():
        leaders = stage(_assign_leaders(edges, seed=len(contractions)))
        n_nodes = leaders.count()
        contractions.append((leaders, n_nodes))
        with_left_leader = join_lookup(
            edges, leaders.toDF("a", "left"), "a", "b", table_rows=n_nodes
        )
        edges = stage(
            join_lookup(
                with_left_leader,
                leaders.toDF("b", "right"),
                "b",
                "a",
                table_rows=n_nodes,
            )
            .filter(col("left") != col("right"))
            .select(
                least("left", "right").alias("a"), greatest("left", "right").alias("b")
            )
            .distinct()
        )

    components, n_nodes = contractions.pop()
    for prev_leaders, n_prev_nodes in reversed(contractions):
        component_lookup = components.toDF("component", "merged_into")
        joined = join_lookup(
            prev_leaders, component_lookup, "component", "node", "left", n_nodes
        )
        final_component = coalesce("merged_into", "component").alias("component")
        components = joined.select("node", final_component)
        n_nodes = n_prev_nodes
    return components


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("leader")
        )

    min_endpoint = least(rank_endpoint("a"), rank_endpoint("b")).alias("first_end")
    return (
        edges.select(min_endpoint, explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(F.min("first_end").leader.alias("component"))
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``rank`` and ``n_incoming`` of each ``node`` in (source, target) edges.

    Parallel edges each count, and dangling nodes distribute their rank evenly. Ranks sum to 1,
    so any rank not propagated along edges is a uniform base term that needs no join.
    """
    edge_counts = materialize(
        edges.groupBy("source", "target").agg(count("*").alias("n"))
    )
    out_degrees = materialize(
        edge_counts.groupBy("source").agg(F.sum("n").alias("n_outgoing"))
    )
    weight = (damping * col("n") / col("n_outgoing")).alias("weight")
    weighted_edges = materialize(
        edge_counts.join(out_degrees, "source").select("source", "target", weight)
    )
    nodes = (
        edge_counts.select(col("target").alias("node"), "n")
        .unionByName(out_degrees.select(col("source").alias("node"), lit(0).alias("n")))
        .groupBy("node")
        .agg(F.sum("n").alias("n_incoming"))
    )
    n_nodes = max(nodes.count(), 1)

    def with_rank(df: DataFrame, join_key: str, salt_column: str) -> DataFrame:
        inflow_lookup = inflows.withColumnRenamed("target", join_key)
        rank = coalesce("inflow", lit(0.0)) + (1 - total_inflow) / n_nodes
        return join_lookup(
            df, inflow_lookup, join_key, salt_column, "left", n_nodes
        ).withColumn("rank", rank)

    inflows, total_inflow = (
        weighted_edges.select("target", lit(0.0).alias("inflow")).limit(0),
        0.0,
    )
    for _ in range(iterations):
        inflow = F.sum(col("rank") * col("weight")).alias("inflow")
        inflows = materialize(
            with_rank(weighted_edges, "source", "target").groupBy("target").agg(inflow)
        )
        total_inflow = inflows.agg(F.sum("inflow")).first()[0] or 0.0
    return with_rank(nodes, "node", "node").select("node", "rank", "n_incoming")
