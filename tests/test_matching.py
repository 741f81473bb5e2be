"""Tests for term matching, hashtag extraction and sentence splitting."""

import pytest
from pyspark.sql.functions import lit

from moodline.functions.text import extract_hashtags, split_sentences
from moodline.operators.matching import TermMatcher, filter_tracked_posts
from tests import brute_force
from tests.support import assert_rows_equal, frame, make_post, make_terms

ACCENT = "\N{COMBINING ACUTE ACCENT}"

TERMS = [
    *[
        "happy",
        "HAPPY",
        "#happy",
        "café",
        "ミロカ",
        "q++",
        "a.*b",
        "(open",
        "$up",
        "r2-k7",
        "οδος",
    ],
    *["night market", " tea", "a a", "😀", ":)", "\\E.", "%s", "|", "\\", " ", ""],
]

TEXTS = [
    *[
        "Happy!",
        "#happy",
        "@happy's",
        "http://x.example/happy/",
        "unhappy happy",
        "😀happy",
    ],
    *[
        "unhappy",
        "#happyhour",
        "happy_day",
        "happy2",
        "éhappy",
        "𝐀happy",
        "happy𝐀",
        "ｈａｐｐｙ",
    ],
    *[
        "x#happy",
        f"happy{ACCENT}",
        "CAFÉ",
        f"cafe{ACCENT}",
        "ミロカ森",
        "森 ミロカ",
        "q++",
        "q+++",
        "q++x",
    ],
    *[
        "a.*b",
        "a--b",
        "((open)",
        "x(open",
        "$UP",
        "r2-k7-x",
        "Night Market",
        "night  market",
    ],
    *[
        "green tea",
        ", tea",
        "ba a a",
        "ba a",
        "😀😀",
        "x:)",
        ":))",
        "\\e.",
        "\\ex",
        "100 %s",
        "",
    ],
    *["a | b", "a|b", "\\ ", "- -", "HAPPY\N{NBSP}İ ΟΔΟΣ"],
]


@pytest.fixture(scope="module")
def posts(spark):
    return frame(
        spark, "posts", [make_post(n, text) for n, text in enumerate([*TEXTS, None])]
    )


def test_single_term_matches_whole_words_case_insensitively(posts):
    matched_texts = [row.text for row in filter_tracked_posts(posts, "Happy").collect()]
    assert matched_texts == [*TEXTS[:6], "x#happy", f"happy{ACCENT}", TEXTS[-1]]


def test_language_filter_requires_exact_match(spark):
    rows = [
        make_post(n, "happy", lang=lang)
        for n, lang in enumerate(["en", "EN", "en-gb", "", None])
    ]
    assert_rows_equal(
        filter_tracked_posts(frame(spark, "posts", rows)).select("lang"), [("en",)]
    )


@pytest.mark.parametrize("max_broadcast_rows", [1000, 3], ids=["broadcast", "joined"])
def test_term_matcher_agrees_with_brute_force(spark, posts, max_broadcast_rows):
    matcher = TermMatcher(
        frame(spark, "tracked_terms", make_terms(*TERMS)), max_broadcast_rows
    )
    expected = [
        (term_id, text)
        for term_id, term in enumerate(TERMS, 1)
        for text in TEXTS
        if brute_force.mentions(text, term)
    ]
    assert_rows_equal(
        matcher.match(posts.union(posts)).select("term_id", "text"), expected * 2
    )


@pytest.mark.parametrize(
    ("text", "tags"),
    [
        ("##Sun! #sun #SUN_2", ["sun", "sun_2"]),
        ("#a#b x#c 𝐀#d # #", ["a"]),
        ("(#Été) 😀#森", ["été", "森"]),
        (None, None),
    ],
)
def test_extract_hashtags(spark, text, tags):
    assert spark.range(1).select(extract_hashtags(lit(text))).first()[0] == tags


def test_split_sentences(spark):
    sentences_df = spark.range(1).select(
        split_sentences(lit("One. Two!\N{NBSP} v1.2 ok?\nThree\n\nFour, five"))
    )
    assert sentences_df.first()[0] == [
        "One.",
        "Two!",
        " v1.2 ok?",
        "Three",
        "",
        "Four, five",
    ]
