"""Tests for graph algorithms on worst-case topologies: long chains, hubs, cycles and cliques."""

import random
from collections import defaultdict

from moodline.operators import authors
from moodline.operators.copies import deduplicate_posts
from moodline.operators.graphs import connected_components, find_roots
from moodline.operators.hashtag_graph import HashtagGraph
from moodline.operators.hashtags import score_tagged
from moodline.plans.authors import reply_thread_sentiment
from moodline.plans.hashtags import hashtag_clusters, hashtag_sentiment_propagation
from moodline.sources.archive import Archive
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_to_archive,
    make_post,
)


def test_find_roots_handles_deep_chains_hubs_and_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 701)]
    hub = [(n, 1000) for n in range(1001, 1200)]
    cycles = [
        (2000, 2000),
        (2001, 2002),
        (2002, 2003),
        (2003, 2001),
        (2004, 2001),
        (2005, 2004),
    ]
    edges_df = spark.createDataFrame(chain + hub + cycles, "node long, parent long")
    expected = [(n, 0, n) for n, _ in chain] + [(n, 1000, 1) for n, _ in hub]
    assert_rows_equal(find_roots(edges_df), expected)


def test_reply_threads_handle_skewed_parent_key(spark, archive, monkeypatch):
    parents = [None, 0, *[1] * 1000, *range(2, 12), *[None] * 1988]
    append_to_archive(
        archive,
        "posts",
        [make_post(n, "day", reply_to=parent) for n, parent in enumerate(parents)],
    )
    traversed_edges = []
    monkeypatch.setattr(
        authors,
        "find_roots",
        lambda edges_df: traversed_edges.extend(edges_df.collect())
        or find_roots(edges_df),
    )
    assert_rows_equal(reply_thread_sentiment(spark, archive), [(0, 1011, 3, 0.5, 0.5)])
    assert len(traversed_edges) == 11


def test_connected_components_handles_long_chain_and_hub(spark):
    chain_nodes = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *[(1000, n) for n in range(1001, 1100)],
        (2000, 2001),
    ]
    members = defaultdict(set)
    for row in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        members[row.component].add(row.node)
    assert sorted(members.values(), key=min) == [
        set(chain_nodes),
        set(range(1000, 1100)),
        {2000, 2001},
    ]


def test_large_repeated_tag_list_avoids_pair_explosion(spark, archive):
    """Materializing all 200 million tag pairs would make this test run for hours."""
    repeated_tags = " ".join(f"#t{n:05}" for n in range(20_000))
    append_to_archive(
        archive,
        "posts",
        [
            make_post(1, repeated_tags),
            make_post(2, f"{repeated_tags} #extra"),
            make_post(3, "#alone"),
        ],
    )
    clusters_df = (
        hashtag_clusters(spark, archive)
        .groupBy("cluster_tag", "n_tags", "n_posts")
        .count()
    )
    assert_rows_equal(clusters_df, [("t00000", 20_000, 2, 20_000)])
    propagated_df = hashtag_sentiment_propagation(spark, archive, iterations=1)
    assert_rows_equal(
        propagated_df.groupBy("n_neighbours").count(), [(20_000, 20_001), (0, 1)]
    )


def test_tiled_pairing_of_large_tag_sets_matches_reference_sql(spark, archive):
    rng = random.Random(5)
    texts = [" ".join(f"#t{n}" for n in rng.sample(range(200), 14)) for _ in range(16)]
    posts = [
        make_post(n, rng.choice(["good ", "bad "]) + text)
        for n, text in enumerate(texts)
    ]
    append_to_archive(archive, "posts", posts)
    tables = Archive(spark, archive)
    tagged_df = deduplicate_posts(
        score_tagged(tables.english_posts(), tables.scorer()), "tags"
    )
    graph = HashtagGraph(tagged_df, tile_size=3)
    assert assert_matches_sql(graph.clusters(2, 50), "hashtag_clusters", archive) > 10
    assert_matches_sql(
        graph.spread_sentiment(10, 5.0), "hashtag_sentiment_propagation", archive
    )
