"""Tests that posts are scored with the lexicon as of their arrival time."""

import random

import pytest

from moodline.sources.archive import Archive
from moodline.streaming import lexicon_updates
from moodline.streaming.runner import RunConfig, drain_and_stop
from tests import brute_force
from tests.awkward import edge_case_text
from tests.support import (
    LEXICON,
    assert_rows_equal,
    at,
    make_edit,
    append_to_archive,
    make_post,
)


@pytest.mark.parametrize("is_joined", [False, True], ids=["broadcast", "joined"])
def test_scores_match_brute_force_edit_replay(spark, archive, request, is_joined):
    if is_joined:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(1)
    tokens = ["happy", "sad", "sad.", ":)", "wow", "(bad)", "tea"]
    valences = [None, -1.5, 0.5, 3.0]
    edits = [
        make_edit(n, rng.choice(tokens), rng.choice(valences), rng.randrange(1, 9))
        for n in range(40)
    ]
    posts = [
        make_post(n, edge_case_text(rng), rng.randrange(10), ts=None)
        for n in range(300)
    ]
    append_to_archive(archive, "lexicon_edits", edits)
    append_to_archive(
        archive,
        "posts",
        [*posts, *posts[:9], make_post(400, None), make_post(401, "sad", lang="fr")],
    )

    def compute_expected_row(post):
        applied_edits = [
            edit for edit in edits if edit["edited_at"] <= post["received_at"]
        ]
        applied_edits.sort(key=lambda edit: edit["edited_at"])
        entries = LEXICON | {edit["token"]: edit["valence"] for edit in applied_edits}
        lexicon = {
            token: value for token, value in entries.items() if value is not None
        }
        compound = brute_force.compound(post["text"], lexicon)
        return (
            post["post_id"],
            applied_edits[-1]["edited_at"] if applied_edits else None,
            compound,
            (compound + 1) / 2,
        )

    assert_rows_equal(
        lexicon_updates.stream_lexicon_updates(spark, archive),
        map(compute_expected_row, posts),
    )


def test_edits_apply_without_restart_and_preserve_existing_scores(
    spark, archive, output
):
    append_to_archive(archive, "lexicon_edits", [])
    append_to_archive(archive, "posts", [make_post(1, "wow", 10)])
    tables = Archive(spark, archive)
    run_config = RunConfig(output)
    lookup_dfs = tables.table("lexicon"), tables.table("rule_words")
    query = lexicon_updates.start_scoring_as_of(
        tables.stream("posts"),
        *lookup_dfs,
        lambda: tables.table("lexicon_edits"),
        run_config
    )
    query.processAllAvailable()
    append_to_archive(archive, "lexicon_edits", [make_edit(1, "wow", 2.0, 5)])
    append_to_archive(
        archive.parent, "posts", [make_post(1, "wow", 10), make_post(2, "wow", 20)]
    )
    (archive.parent / "posts.parquet/part-0.parquet").rename(
        archive / "posts.parquet/new.parquet"
    )
    drain_and_stop(query)
    stored_df = (
        lexicon_updates.scores_as_of_table(spark, run_config).read().drop("sentiment")
    )
    assert_rows_equal(stored_df, [(1, None, 0.0), (2, at(5), brute_force.squeeze(2.0))])
