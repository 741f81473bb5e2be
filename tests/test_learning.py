"""Tests for ML models using held-out accuracy, closed-form solutions and synthetic clusters."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from moodline.catalog import get_reference_sql
from moodline.learning import classifier, ratings, themes, valences
from moodline.operators.copies import with_texts
from moodline.operators.windows import hour_start
from moodline.sources.archive import Archive
from moodline.sources.lexicons import load_scorer
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    at,
    frame,
    append_to_archive,
    make_post,
    query,
    make_terms,
)


def labels(polarities, fold, first_id=0):
    indexed_polarities = enumerate(polarities, first_id)
    return [
        {"post_id": n, "polarity": polarity, "fold": fold}
        for n, polarity in indexed_polarities
    ]


@pytest.mark.parametrize("max_broadcast_rows", [1000, 1], ids=["broadcast", "joined"])
def test_labeled_posts_are_deduplicated(spark, max_broadcast_rows):
    posts_df = frame(
        spark,
        "posts",
        [make_post(0, "rated"), make_post(1, None), make_post(7, "unrated")] * 3,
    )
    labels_df = frame(spark, "post_labels", labels([1, 0, -1], "train"))
    labeled_posts_df = with_texts(labels_df, posts_df, max_broadcast_rows)
    assert_rows_equal(labeled_posts_df, [(0, 1, "train", "rated")])


def test_classifier_beats_majority_class_baseline_on_held_out_posts(
    spark, sample, output
):
    rows = classifier.train_polarity_classifier(spark, sample, output=output).collect()
    held_out = (
        query(sample, get_reference_sql("rated_scores"))
        .filter("fold = 'test'")
        .select("post_id")
    )
    assert sorted(row[:1] for row in rows) == sorted(held_out.fetchall())
    assert all(1 / 3 <= row.confidence <= 1 for row in rows)

    accuracy = sum(row.predicted == row.polarity for row in rows) / len(rows)
    baseline_accuracy = max(Counter(row.polarity for row in rows).values()) / len(rows)
    assert accuracy > baseline_accuracy + 0.2
    report_df = spark.read.json(f"{output}/version=*/accuracy")
    assert report_df.first().accuracy == pytest.approx(accuracy)


def test_classifier_ignores_test_labels_and_handles_edge_case_texts(
    spark, archive, output
):
    texts = ["yay", "ugh", "not yay"] * 5 + ["yay", "not yay", "", "unseen", None]
    append_to_archive(
        archive, "posts", [make_post(n, text) for n, text in enumerate(texts)] * 2
    )
    append_to_archive(
        archive,
        "post_labels",
        labels([1, -1, -1] * 5, "train") + labels([0] * 5, "test", 15),
    )
    for _ in range(2):
        rows = sorted(
            classifier.train_polarity_classifier(
                spark, archive, output=output
            ).collect()
        )
    assert [row.predicted for row in rows[:2]] == [1, -1]
    assert len(rows) == 4 and all(
        row.predicted in (-1, 0, 1) and row.confidence for row in rows
    )


def test_streaming_inference_matches_batch(spark, sample, tmp_path):
    streamed_df = classifier.stream_learned_sentiment(
        spark, sample, output=str(tmp_path)
    )
    archive = Archive(spark, sample)
    expected_df = (
        classifier.predict(
            archive.english_posts("ts"), classifier.load_model(spark, str(tmp_path))
        )
        .join(archive.table("post_labels").filter("fold = 'test'"), "post_id", "left")
        .groupBy(hour_start())
        .agg(
            count("*"),
            expr("avg((predicted + 1) / 2)"),
            count("polarity"),
            expr("count_if(polarity = predicted)"),
        )
    )
    assert_rows_equal(streamed_df, expected_df.collect())
    assert streamed_df.agg(F.sum("n_right") / F.sum("n_rated")).first()[0] > 0.6


def test_resumed_stream_reuses_saved_model(spark, archive, output):
    append_to_archive(archive, "posts", [make_post(n, "yay") for n in range(3)])
    append_to_archive(archive, "post_labels", labels([1] * 3, "train"))
    classifier.stream_learned_sentiment(spark, archive, output=output)
    append_to_archive(archive, "posts", [make_post(n, "yay") for n in range(3, 30)])
    append_to_archive(
        archive, "post_labels", labels([-1] * 26, "train", 3) + labels([1], "test", 29)
    )
    resumed_df = classifier.stream_learned_sentiment(spark, archive, output=output)
    assert_rows_equal(resumed_df, [(at(), 30, 1.0, 1, 1)])


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_fitted_valences_solve_normal_equations(spark, request, data):
    archive_dir = request.getfixturevalue(data)
    hits = query(
        archive_dir,
        f"""SELECT post_id, polarity, token,
                   if(n_negators > 0, -0.74, 1) / count(*) OVER (PARTITION BY post_id)
            FROM ({get_reference_sql("explain_scores")}) JOIN post_labels USING (post_id)
            WHERE fold = 'train' AND polarity IS NOT NULL""",
    ).fetchall()
    lexicon = dict(query(archive_dir, "SELECT token, valence FROM lexicon").fetchall())
    row_index = {post_id: n for n, post_id in enumerate({hit[0] for hit in hits})}
    column_index = {token: n for n, token in enumerate({hit[2] for hit in hits})}
    x = np.zeros((len(row_index), len(column_index)))
    y = np.zeros(len(row_index))
    for post_id, polarity, token, weight in hits:
        x[row_index[post_id], column_index[token]] += weight
        y[row_index[post_id]] = 2 * polarity
    prior = np.array([lexicon[token] for token in column_index])
    ridge_solution = np.linalg.solve(
        x.T @ x + 5 * np.eye(len(prior)), x.T @ y + 5 * prior
    )
    n_posts = Counter(token for _, token in {(hit[0], hit[2]) for hit in hits})

    rows = valences.fit_lexicon_valences(spark, archive_dir).collect()
    assert {row.token: row.valence for row in rows} == lexicon
    for row in rows:
        assert row.n_posts == n_posts[row.token]
        if row.n_posts:
            assert row.fitted_valence == pytest.approx(
                ridge_solution[column_index[row.token]], abs=0.005
            )
        else:
            assert row.fitted_valence == row.valence


def test_scorer_loads_latest_fitted_lexicon(spark, archive, output, no_broadcasts):
    append_to_archive(archive, "posts", [make_post(n, "good") for n in range(5)])
    append_to_archive(archive, "post_labels", labels([-1] * 5, "train"))
    for penalty in (1.0, 5.0):
        valences.fit_lexicon_valences(spark, archive, penalty=penalty, output=output)
    scored_df = load_scorer(spark, output).score(Archive(spark, archive).table("posts"))
    assert scored_df.first().compound == brute_force.squeeze((1.9 - 2) / 2)


def test_saved_calibration_applies_to_new_scores(spark, archive, output):
    append_to_archive(
        archive,
        "posts",
        [make_post(n, t) for n, t in enumerate(["sad", "bad", "meh", "meh", "good"])],
    )
    append_to_archive(archive, "post_labels", labels([-1], "train"))
    ratings.calibrate_sentiment(spark, archive, output=output)
    append_to_archive(archive, "post_labels", labels([1, 0, 0, 1], "train", 1))
    calibration_df = ratings.calibrate_sentiment(spark, archive, output=output).orderBy(
        "compound_e4"
    )
    assert [row.p_positive for row in calibration_df.collect()] == pytest.approx(
        [0, 1 / 3, 1 / 3, 1]
    )
    scores_df = spark.createDataFrame(
        [(-1.0,), (-0.2,), (1.0,), (None,)], "compound double"
    )
    expected = [(-1.0, 0.0), (-0.2, 1 / 3), (1.0, 1.0), (None, None)]
    assert_rows_equal(ratings.with_calibration(scores_df, output), expected)


def test_discovers_synthetic_themes_by_hour(spark, archive):
    append_to_archive(archive, "tracked_terms", make_terms("train"))
    delay_texts = [
        "bad train, signal delay today",
        "sad train delay at the platform",
        "bad train signal",
    ]
    price_texts = [
        "bad train ticket price today",
        "sad train: the price, fare",
        "sad train ticket fare",
    ]
    texts = [(text, 0) for text in delay_texts * 6] + [
        (text, 3600) for text in price_texts * 4
    ]
    texts += [
        ("bad train oddity", 0),
        *[("good train today", 0), ("sad bad day today", 0)] * 30,
    ]
    append_to_archive(
        archive,
        "posts",
        [make_post(n, text, seconds) for n, (text, seconds) in enumerate(texts)],
    )

    rows = themes.discover_complaint_themes(spark, archive).collect()
    assert sum(row.n for row in rows) == 31
    assert [
        (row.n, row.typical_words) for row in rows if row.theme == themes.OTHER_THEME
    ] == [(1, None)]
    words_by_hour = defaultdict(set)
    for row in rows:
        words_by_hour[row.hour_start].update((row.typical_words or "").split())
    assert words_by_hour == {
        at(0): {"signal", "delay", "platform"},
        at(3600): {"ticket", "price", "fare"},
    }


def test_complaint_matches_theme_on_lowest_weight_word(spark):
    rows = [(1, 1, f"word{n}", 200.0 - n) for n in range(150)] + [
        (1, 2, "word149", 1.0)
    ]
    weights_df = spark.createDataFrame(
        rows, "term_id long, wording long, word string, weight double"
    )
    assignments_df = spark.createDataFrame(
        [(1, 1, 7)], "term_id long, wording long, theme int"
    )
    nearest_df = themes.assign_nearest_themes(
        weights_df, themes.compute_theme_centroids(weights_df, assignments_df)
    )
    assert_rows_equal(nearest_df, [(1, 1, 7), (1, 2, 7)])


def test_each_complaint_is_counted_in_exactly_one_theme(spark, awkward):
    themes_df = themes.discover_complaint_themes(spark, awkward)
    negative_counts = query(
        awkward,
        f"""SELECT term_id, hour_start, n_negative
            FROM ({get_reference_sql("term_hourly_sentiment")}) WHERE n_negative > 0""",
    )
    assert_rows_equal(
        themes_df.groupBy("term_id", "hour_start").sum("n"), negative_counts.fetchall()
    )
