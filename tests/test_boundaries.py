"""Boundary tests for each report, with small inputs and hand-computed expected results."""

import math
from datetime import date

import pytest

from moodline.catalog import jobs
from tests.support import (
    assert_rows_equal,
    at,
    append_to_archive,
    make_post,
    make_raw_line,
    record,
    run_checks_concurrently,
    make_status_line,
    make_terms,
)

HOUR, DAY, TODAY = 3600, 86400, date(2024, 2, 28)

# A valence sum of 1 gives compound 0.25 and sentiment 0.625; a sum of 7 gives 0.875 and 0.9375.
WORD_TABLES = {
    "lexicon": [
        {"token": token, "valence": valence}
        for token, valence in {
            "up": 1,
            "down": -1,
            "top": 7,
            "edge": 0.194,
            "happy": 1,
        }.items()
    ],
    "rule_words": [{"token": "not", "kind": "negator"}],
    "tracked_terms": make_terms("tea"),
}


def posts(*rows, **fields):
    """Build posts with IDs starting at 0. Each row is a text or (text, seconds[, overrides])."""
    rows = [(row, 0, {}) if isinstance(row, str) else (*row, {})[:3] for row in rows]
    return {
        "posts": [
            make_post(n, text, s, **fields | overrides)
            for n, (text, s, overrides) in enumerate(rows)
        ]
    }


def log(table, *rows):
    """Build records for topic "a" from (value, seconds) tuples."""
    return {table: [record("a", offset, *row) for offset, row in enumerate(rows)]}


def make_sessions(*rows):
    intervals = [(at(start), end and at(end)) for start, end in rows]
    columns = "session_id", "connected_at", "disconnected_at"
    return {
        "viewer_sessions": [
            dict(zip(columns, (n, *interval))) for n, interval in enumerate(intervals)
        ]
    }


# With a single edge, each iteration updates the source's rank x to 0.5 - 0.425 x.
SOURCE_RANK = 0.5 / 1.425 + (0.5 - 0.5 / 1.425) * (-0.425) ** 15

NOTICES = [
    None,
    " \t",
    "[]",
    '{"delete":{},"limit":{}}',
    '{"delete":1,"limit":{}}',
    '{"id":"1"}',
]

CASES = {
    "feed_health": (
        {
            "status_lines": [
                *(make_raw_line(n, payload) for n, payload in enumerate(NOTICES)),
                make_status_line(7, "#Happy", delete={}),
                make_status_line(8, "unhappy", HOUR - 1e-6),
                make_status_line(9, "happy", HOUR, lang="EN"),
            ]
        },
        [(at(), 8, 2, 1, 2, 1, 1, 1, 2, 1), (at(HOUR), 1, 0, 0, 1, 0, 0, 0, 0, 0)],
    ),
    "topic_offset_audit": (
        {
            "text_messages": [
                record("a", n, None, s)
                for n, s in [(3, 9), (3, 9), (4, 9), (7, 1), (9, 5)]
            ],
            "score_messages": [],
            "average_messages": [],
        },
        [("text_messages", "a", 0, 4, 1, 3, 9, 3, 2, 1)],
    ),
    "lateness_budget": (
        posts(
            *[
                ("", s, {"received_at": at(r)})
                for s, r in zip([100, 0, 90, 89.5], [0, 0, 1, 1])
            ]
        ),
        [
            (2, 4, 2, 2),
            (10, 4, 1, 1),
            *[(delay, 4, 0, 0) for delay in (60, 600, HOUR, DAY)],
        ],
    ),
    "explain_scores": (
        posts("not a xx yy UP down but top"),
        [
            (0, 4, "up", 1.0, 1, 1.733 * -0.74 * 0.5),
            (0, 5, "down", -1.0, 0, -0.5),
            (0, 7, "top", 7.0, 0, 10.5),
        ],
    ),
    "scoring_rule_effects": (
        posts("not up", "xx!"),
        [
            ("negation", 2, 1, 1, (0.25 + 0.1877) / 2, 0.5625),
            *[
                (rule, 2, 0, 0, 0.0, 0.5 - 0.1877 / 4)
                for rule in ("capitals", "degree", "contrast", "punctuation")
            ],
        ],
    ),
    "score_document_sentences": (
        {
            "documents": [
                {
                    "doc_id": 1,
                    "text": "up. up.\n. a\ndown.\N{NBSP}up.down",
                    "lang": "en",
                },
                {"doc_id": 2, "text": None, "lang": "en"},
            ]
        },
        [(1, 4, 3, 2.125 / 4, 0.375, 0.625, 0.625), (2, 0, 0, None, None, None, None)],
    ),
    "timeline_zoom_levels": (
        log("score_messages", (0, 0), (0.5, 1.999999), (1, 2), ("x", 4)),
        [("a", zoom, at(), 3, 0.5, 2, 0.25, 1.0) for zoom in ("minute", "hour", "day")],
    ),
    "timeline_sparkline": (
        log(
            "average_messages", (0.5, 0), (0.75, 0), (0.25, 1), (0, 1.000001), (1, 400)
        ),
        [
            ("a", 0, 3, 0.5, 0.25, 0.25, 0.75),
            ("a", 1, 1, *[0.0] * 4),
            ("a", 399, 1, *[1.0] * 4),
        ],
    ),
    "timeline_gap_fill": (
        log("score_messages", (0.25, 59.999999), ("x", 60), (1, 180), ("x", 240)),
        [
            ("a", at(0), 1, 0.25, 0),
            ("a", at(60), 0, 0.25, 1),
            ("a", at(120), 0, 0.25, 2),
            ("a", at(180), 1, 1.0, 0),
        ],
    ),
    "timeline_outages": (
        log("average_messages", (1, 0), (1, 10), ("x", 15), (1, 20.000001)),
        [("a", at(10), at(20.000001), 10.000001)],
    ),
    "tune_window_length": (
        log("score_messages", (1, 0), (1, 2)),
        [
            ("a", 2, 2, 2, math.sqrt(0.125)),
            *[("a", s, 1, 2, 0.5) for s in (10, 60, 600, HOUR)],
        ],
    ),
    "viewer_concurrency": (
        make_sessions((0, 10), (10, HOUR), (20, None), (30, 30)),
        [(at(), 3, 1, 2, 2), (at(HOUR), 0, 1, 1, 1)],
    ),
    "arrival_vs_event_means": (
        posts(("happy", 59, {"received_at": at(60)}), ("happy down", 0)),
        [(at(0), 2, 0.5625, 1, 0.5, 1), (at(60), 0, None, 1, 0.625, 0)],
    ),
    "term_hourly_sentiment": (
        posts("tea edge jam", "tea", "up")
        | {"tracked_terms": make_terms("tea", "jam")},
        [(1, at(), 2, 0.5125, 1, 1, 0, 1.0), (2, at(), 1, 0.525, 1, 0, 0, 0.5)],
    ),
    "term_weighted_sentiment": (
        posts(
            ("tea up", 0, {"author_id": 1, "followers": 3}),
            ("tea up", 0, {"author_id": 1, "followers": 0}),
            ("tea down", 0, {"followers": 1}),
            ("tea", 0, {"author_id": None}),
            repost_of=9,
        ),
        [(1, TODAY, 4, 2.125 / 4, 2, 0.5, 0.5625, None)],
    ),
    "explain_term_shift": (
        posts(
            *[("tea down", DAY - 1, {"author_id": 7})] * 3,
            "tea",
            ("tea up", DAY, {"author_id": 7}),
            ("tea down", DAY),
            ("tea", 3 * DAY),
        ),
        [(1, date(2024, 2, 29), 1, 1, 1, 1.625 / 4, 2.375 / 4, 0.5)],
    ),
    "term_extreme_posts": (
        posts(
            "tea up",
            "tea up",
            "tea up",
            "tea top",
            "tea",
            ("tea down", 0, {"repost_of": 1}),
        ),
        [
            (1, TODAY, "positive", 1, 3, 0.875, "tea top"),
            (1, TODAY, "positive", 2, 0, 0.25, "tea up"),
            (1, TODAY, "positive", 3, 1, 0.25, "tea up"),
        ],
    ),
    "term_sentiment_drivers": (
        posts("tea up top edge up", "tea not up", ts=None),
        [
            (1, "up", 1, "up", 2, 2.0),
            (1, "up", 2, "edge", 1, 0.194),
            (1, "up", 3, "top", 1, 7.0),
            (1, "down", 1, "up", 1, -0.74),
        ],
    ),
    "term_sentiment_spikes": (
        posts(
            *["tea up", "tea down"] * 5,
            *[("tea top", DAY)] * 3,
            ("tea", 2 * DAY + HOUR),
        ),
        [
            (1, at(), 10, 0.5, 0, None, None, "none"),
            (1, at(DAY), 3, 0.9375, 10, 0.5, 3.5 * math.sqrt(2.7), "up"),
            (1, at(2 * DAY + HOUR), 1, 0.5, 0, None, None, "none"),
        ],
    ),
    "term_negative_episodes": (
        posts(
            *[("tea down", n * HOUR) for n in (23, 24, 25, 26, 28)],
            ("tea up", 25 * HOUR),
        ),
        [(1, at(23 * HOUR), at(25 * HOUR), 2, 2, 0.375)],
    ),
    "term_context_sentiment": (
        posts("tea up. down\ntea. teas up"),
        [(1, 0, 2, 0.5625, 0.625)],
    ),
    "term_self_bias": (
        posts("happy", "happy down tea")
        | {"tracked_terms": make_terms("HAPPY", "tea")},
        [(1, at(), 2, 0.5625, 0.4375, 1)],
    ),
    "lexicon_coverage": (
        posts("tea up down", "tea up", "tea", "tea"),
        [(1, TODAY, 4, 2.125 / 4, 0.5, 0.5625)],
    ),
    "language_coverage": (
        posts(*[("tea", 0, {"lang": lang}) for lang in ("en", "EN", "", None, "und")]),
        [(1, "en", 1, 0.2, True), (1, "EN", 1, 0.2, False), (1, "und", 3, 0.6, False)],
    ),
    "hashtag_sentiment": (
        posts("##Sun, #sun up", ("#sun#b x#c", DAY - 1e-6, {"author_id": None})),
        [("sun", TODAY, 2, 1, 0.5625)],
    ),
    "trending_hashtags": (
        posts(("#aa", HOUR - 1e-6), ("#aa", HOUR), *[("#aa #bb", 7 * HOUR)] * 3),
        [
            (at(7 * HOUR), 1, "bb", 3, 0, 3.0, 0.5),
            (at(7 * HOUR), 2, "aa", 3, 1, 1.5, 0.5),
        ],
    ),
    "related_hashtags": (
        posts("#tea #aa #bb up", "#tea #aa", "tea", "#aa"),
        [(1, 1, "aa", 2, 0.5, 0.5625)],
    ),
    "flooding_authors": (
        posts(
            ("xx", 0),
            ("xx", 30),
            ("XX", 60),
            ("up", 89.999999),
            ("xx", 90),
            author_id=1,
        ),
        [(1, 3, at(89.999999), 5, 3, 0.525)],
    ),
    "author_influence": (
        posts(
            "up", ("up", 0, {"repost_of": 0, "lang": "fr"}), ("up", 0, {"repost_of": 2})
        ),
        [(0, 1 - SOURCE_RANK, 1, 0.625), (1, SOURCE_RANK, 0, None)],
    ),
    "evaluate_scorer": (
        posts("edge", "xx", "up")
        | {
            "post_labels": [
                {"post_id": n, "polarity": p} for n, p in enumerate([1, 0, None])
            ]
        },
        [
            (5, 1, 1, 1, 1.0, 1.0),
            (5, 0, 0, 1, 1.0, 1.0),
            *[
                (band, label, 0, 1, 1.0, 0.5)
                for band in (10, 20, 30, 50)
                for label in (0, 1)
            ],
        ],
    ),
    "expand_lexicon": (
        posts(*["up Yay yay x1 rare not"] * 4, "down yay x1 not", "yay rare"),
        [("yay", 4, 1, math.log(5 * 3 / (2 * 6)))],
    ),
    "forecast_term_sentiment": (
        posts(
            *zip(["tea up", "tea down"] * 7, range(0, 13 * HOUR, HOUR)),
            ("tea top", 20 * HOUR),
        ),
        [(1, 12, 1.0, -1.0, at(21 * HOUR), 0.0625)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_job(name):
        for table, rows in (WORD_TABLES | CASES[name][0]).items():
            append_to_archive(root / name, table, rows)
        return jobs()[name](spark, root / name).collect()

    root = tmp_path_factory.mktemp("boundaries")
    return run_checks_concurrently(request, run_job)


@pytest.mark.parametrize("name", CASES)
def test_job_handles_boundary_conditions(results, name):
    assert_rows_equal(results[name].result(), CASES[name][1])
