"""Cluster hashtags by co-occurrence and propagate sentiment across the graph.

Posts are pre-aggregated by distinct tag set, so duplicates and campaigns collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from moodline.operators.graphs import connected_components
from moodline.operators.hashtags import explode_tags
from moodline.operators.tuning import join_lookup
from moodline.operators.windows import count_and_total, pooled_count_and_mean
from moodline.session import materialize, parallelism


class HashtagGraph:
    """Tag co-occurrence graph built from deduplicated, scored posts with a ``tags`` column.

    Tags that occur in exactly the same posts form an equivalence class (the ``twins`` column).
    This is typical of the tail of a long tag list, whether posted once or many times. Pair
    generation uses one representative per class, so such a list produces one row instead of a
    quadratic number.
    """

    def __init__(self, tagged_df: DataFrame, tile_size: int = 128):
        self._tile_size = tile_size
        self._sets = materialize(
            tagged_df.groupBy(sort_array("tags").alias("tags"))
            .agg(*count_and_total())
            .withColumn("set_id", monotonically_increasing_id())
        )
        # Tags that belong to the same tag sets get the same 128-bit signature.
        signature = struct(*[bit_xor(xxhash64(lit(seed), "set_id")) for seed in (1, 2)])
        self._tags = materialize(
            explode_tags(self._sets)
            .groupBy("tag")
            .agg(*pooled_count_and_mean(), signature.alias("twins"))
        )
        self._n_tags = self._tags.count()

    def clusters(self, min_posts: int, max_ratio: int) -> DataFrame:
        """Return each connected tag with its cluster's name, size, post count and mean sentiment.

        Two tags share an edge if at least ``min_posts`` posts contain both, and at most
        ``max_ratio`` times as many contain either.
        """
        frequent_tags = self._tags.filter(col("n") >= min_posts)
        tag_classes = self._twin_classes(frequent_tags)
        n_both = col("n_both")
        n_either = col("a.n") + col("b.n") - n_both
        edges = (
            self._pairs(tag_classes, col("b.n") <= max_ratio * col("a.n"))
            .filter((n_both >= min_posts) & (max_ratio * n_both >= n_either))
            .select(col("a.tag").alias("a"), col("b.tag").alias("b"))
        )
        intra_class_edges = (
            frequent_tags.select("twins", col("tag").alias("a"))
            .join(tag_classes.select("twins", col("tag").alias("b")), "twins")
            .filter(col("a") != col("b"))
        )
        components = connected_components(
            edges.unionByName(intra_class_edges.drop("twins"))
        )
        members = materialize(components.withColumnRenamed("node", "tag"))

        cluster_sizes = members.groupBy("component").agg(
            F.min("tag").alias("cluster_tag"), count("*").alias("n_tags")
        )
        cluster_sentiment = (
            self._join(explode_tags(self._sets), members)
            .select("component", "set_id", "n", "total")
            .distinct()
            .groupBy("component")
            .agg(*pooled_count_and_mean())
        )
        cluster_stats = materialize(cluster_sizes.join(cluster_sentiment, "component"))
        return self._join(members, cluster_stats, "component", spread_by="tag").select(
            "tag", "cluster_tag", "n_tags", col("n").alias("n_posts"), "avg_sentiment"
        )

    def spread_sentiment(self, iterations: int, prior_weight: float) -> DataFrame:
        """Propagate sentiment by iteratively averaging each tag's own mean with its neighbours'.

        The neighbour mean is weighted as ``prior_weight`` posts. Within a tag set, the neighbour
        sum is the set total minus the tag's value, so each iteration is linear in the number of
        tag occurrences.
        """
        tags = self._tags.select(
            "tag", "n", col("avg_sentiment").alias("own_sentiment")
        )
        n = col("n")
        own_sentiment = col("own_sentiment")
        weight = col("weight")
        neighbour_mean = F.sum(weight * (col("set_total") - col("level"))) / F.sum(
            weight * (col("set_size") - 1)
        )
        estimates = tags.withColumn("level", own_sentiment)
        for _ in range(iterations):
            estimates = materialize(
                self._join(self._memberships(), estimates)
                .groupBy("set_id", "weight")
                .agg(
                    F.sum("level").alias("set_total"),
                    count("*").alias("set_size"),
                    collect_list(struct(*estimates.columns)).alias("members"),
                )
                .select("weight", "set_total", "set_size", inline("members"))
                .groupBy(*tags.columns)
                .agg(
                    (
                        (n * own_sentiment + prior_weight * neighbour_mean)
                        / (n + prior_weight)
                    ).alias("level")
                )
            )
        return (
            tags.join(self._neighbour_counts(), "tag")
            .join(estimates.select("tag", "level"), "tag", "left")
            .withColumn("spread_sentiment", coalesce("level", own_sentiment))
            .select("tag", n, "n_neighbours", own_sentiment, "spread_sentiment")
        )

    def _neighbour_counts(self) -> DataFrame:
        """Count the distinct tags that co-occur with each tag."""
        tag_classes = self._twin_classes(self._tags)
        neighbour_sizes = create_map("a.tag", "b.n_twins", "b.tag", "a.n_twins")
        inter_class_counts = (
            self._pairs(tag_classes, lit(True))
            .select(explode(neighbour_sizes).alias("tag", "n_outside"))
            .groupBy("tag")
            .agg(F.sum("n_outside").alias("n_outside"))
        )
        degree = (coalesce("n_outside", lit(0)) + col("n_twins") - 1).alias(
            "n_neighbours"
        )
        class_degrees = tag_classes.join(inter_class_counts, "tag", "left").select(
            "twins", degree
        )
        tag_degrees = self._join(self._tags, class_degrees, "twins", spread_by="tag")
        return tag_degrees.select("tag", "n_neighbours")

    @staticmethod
    def _twin_classes(tags: DataFrame) -> DataFrame:
        """Return one row per equivalence class, represented by its first tag in sort order."""
        return tags.groupBy("twins", "n").agg(
            F.min("tag").alias("tag"), count("*").alias("n_twins")
        )

    def _pairs(self, tag_classes: DataFrame, pair_filter: Column) -> DataFrame:
        """Count the posts shared by co-occurring classes ``a`` and ``b``, less frequent first.

        To limit skew, the pair matrix of a tag set with many classes is split into square tiles,
        which are repartitioned across all tasks.
        """
        tile_size = self._tile_size
        members = col("members")
        row_start = col("row")
        column_start = col("column")
        tiles = (
            self._join(self._memberships(), tag_classes)
            .groupBy("set_id", "weight")
            .agg(
                sort_array(collect_list(struct("n", "tag", "n_twins"))).alias("members")
            )
            .filter(size(members) > 1)
            .withColumn("row", explode(sequence(lit(1), size(members), lit(tile_size))))
            .withColumn(
                "column", explode(sequence(row_start, size(members), lit(tile_size)))
            )
            .select(
                "weight",
                F.slice(members, row_start, tile_size).alias("rows"),
                F.slice(members, column_start, tile_size).alias("columns"),
            )
        )
        return (
            tiles.repartition(parallelism(tag_classes.sparkSession))
            .withColumn("a", explode("rows"))
            .withColumn("b", explode("columns"))
            .filter((col("a") < col("b")) & pair_filter)
            .groupBy("a", "b")
            .agg(F.sum("weight").alias("n_both"))
        )

    def _memberships(self) -> DataFrame:
        """Return one row per tag in each multi-tag set, weighted by the set's post count."""
        multi_tag_sets = self._sets.filter(size("tags") > 1)
        return explode_tags(multi_tag_sets).select(
            "set_id", "tag", col("n").alias("weight")
        )

    def _join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: str = "tag",
        spread_by: str = "set_id",
    ) -> DataFrame:
        """Join a lookup table with at most one row per tag, handling skewed keys in ``df``."""
        return join_lookup(df, lookup_df, key, spread_by, table_rows=self._n_tags)
