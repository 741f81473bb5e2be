"""Test scoring rules individually and against a brute-force implementation."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodline.operators.score_details import score_with_phrases, with_polarity
from moodline.operators.scoring import Scorer, create_word_table
from moodline.plans.scores import score_sentiment, score_special_phrases
from moodline.sources.lexicons import load_scorer, read_lexicon
from tests import brute_force
from tests.brute_force import squeeze
from tests.support import LEXICON, RULE_WORDS, assert_rows_equal

# Expected valence sum for each text, calculated by hand.
EXPECTED_VALENCE_SUMS = {
    "": 0,
    "nothing to see": 0,
    "nothing to see!!!": 0,
    "good": 1.9,
    "(good).": 1.9,
    "x": 0,
    "nice :)": 1.1,
    "nice :).": 0,
    "nice :D": 1.4 + 0.733,
    "GOOD day": 1.9 + 0.733,
    "BAD day": -1.9 - 0.733,
    "GOOD DAY": 1.9,
    "GOOD 42": 1.9 + 0.733,
    "NAÏVE plan": -0.8 - 0.733,
    "ΣΟΦΌΣ": 1.5,
    "very good": 1.9 + 0.293,
    "very bad": -1.9 - 0.293,
    "barely any good": 1.9 - 0.293 * 0.95,
    "very a b good": 1.9 + 0.293,
    "not at all good": 1.9 * -0.74,
    "not at all that good": 1.9,
    "not very good": (1.9 + 0.293) * -0.74,
    "very not good": 1.9 * -0.74 - 0.293 * 0.95,
    "never not good": 1.9 * 0.74 * 0.74,
    "very barely meh": -0.2 + 0.293 + 0.293 * 0.95,
    "very ZERO": 0,
    "super good": 2.9 + 1.9 + 0.293,
    "good but bad but sad": 1.9 * 0.5 - 1.9 * 1.5 - 2.1 * 1.5,
    "good!": 1.9 + 0.292,
    "bad!!!!!!": -1.9 - 4 * 0.292,
    "good?": 1.9,
    "good???": 1.9 + 3 * 0.18,
    "good????": 1.9 + 0.96,
    "good bad!": 0,
    "good\N{NBSP}sad\N{IDEOGRAPHIC SPACE}bad\r\nhappy": 1.9 - 2.1 - 1.9 + 2.7,
    "good\x1fsad": 0,
    "@the_bomb hello": 0,
    "a bad ass-kicking": -1.9,
    "never so-called good": 1.9 * -0.74,
}

EXPECTED_PHRASE_SUMS = {
    "this is the bomb": 3.0,
    "this is not The  Bomb.": 3.0 * -0.74,
    "the bombastic one": 0,
    "yeah right": -2.0,
    "one bad ass car": 1.5,
    "good but the kiss of death": 1.9 * 0.5 - 1.5 * 1.5,
    "kind people": 2.4,
    "kind of good": 1.9 - 0.293,
    "never so happy": 2.7 * 1.5,
    "never this damn happy": 2.7 * 1.25,
    "never happy": 2.7 * -0.74,
    "the least happy": 2.7 * -0.74,
    "least of good": 1.9,
    "at least happy": 2.7,
    "VERY good": 1.9 + 0.293 + 0.733,
    "BARELY good": 1.9 - 0.293 - 0.733,
    "VERY GOOD": 1.9 + 0.293,
}


@pytest.fixture(scope="module")
def words(spark):
    return create_word_table(spark, LEXICON, "valence"), create_word_table(
        spark, RULE_WORDS, "kind"
    )


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


@pytest.mark.parametrize("max_broadcast_rows", [1000, 3], ids=["broadcast", "joined"])
def test_scoring_rules_produce_expected_scores(spark, words, max_broadcast_rows):
    scored = Scorer(*words, max_broadcast_rows).score(
        texts(spark, [*EXPECTED_VALENCE_SUMS, None])
    )
    expected = [
        (text, squeeze(total), (squeeze(total) + 1) / 2)
        for text, total in EXPECTED_VALENCE_SUMS.items()
    ]
    assert_rows_equal(scored, [*expected, (None, None, None)])


def test_texts_are_scored_independently(spark, words):
    df = texts(spark, ["but not very", "good", None, "GOOD", "day but"]).coalesce(1)
    compounds = [row.compound for row in Scorer(*words).score(df).collect()]
    assert compounds == [0, squeeze(1.9), None, squeeze(1.9), 0]


def test_long_text_is_not_truncated(spark, words):
    scored = Scorer(*words).score(texts(spark, ["filler " * 200_000 + "not good"]))
    assert scored.select("compound").first().compound == squeeze(1.9 * -0.74)


WORDS = st.sampled_from([*LEXICON, *RULE_WORDS, "but", "day", "a", "42", "İ", "😀"])
PIECES = st.builds(
    lambda prefix, word, case_fn, suffix: prefix + case_fn(word) + suffix,
    st.sampled_from(["", "", "#", '("']),
    WORDS,
    st.sampled_from([str, str, str.upper, str.title]),
    st.sampled_from(
        [" ", " ", "", "! ", "?? ", ".\n", "\N{NBSP}", "\x1c", "\x85", "… "]
    ),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=40, max_size=80))
def test_polarity_and_compound_match_brute_force(spark, words, generated_texts):
    scored = with_polarity(texts(spark, generated_texts).coalesce(2), Scorer(*words))
    expected = [
        (text, *brute_force.shares(text), brute_force.compound(text))
        for text in generated_texts
    ]
    assert_rows_equal(scored.select("text", "polarity.*"), expected)


def test_phrase_rules_produce_expected_scores(spark, words):
    scored = score_with_phrases(texts(spark, [*EXPECTED_PHRASE_SUMS, None]), *words)
    assert_rows_equal(
        scored,
        [
            (None, None),
            *[(t, squeeze(total)) for t, total in EXPECTED_PHRASE_SUMS.items()],
        ],
    )


def test_phrase_rules_do_not_affect_unmatched_texts(spark, words):
    scored = score_with_phrases(texts(spark, EXPECTED_VALENCE_SUMS), *words)
    assert_rows_equal(
        scored,
        [(text, squeeze(total)) for text, total in EXPECTED_VALENCE_SUMS.items()],
    )


def test_phrase_rules_change_small_fraction_of_sample_scores(spark, sample):
    baseline_scores = set(score_sentiment(spark, sample).collect())
    phrase_scores = set(score_special_phrases(spark, sample).collect())
    assert sorted(row.post_id for row in baseline_scores) == sorted(
        row.post_id for row in phrase_scores
    )
    assert 0 < len(phrase_scores - baseline_scores) < 0.15 * len(baseline_scores)


def test_custom_idioms_use_leftmost_longest_match_per_text(spark, words, no_broadcasts):
    custom_idioms = {
        "dead good": 2.0,
        "dead good riddance": -3.0,
        "good grief": -1.0,
        "the bomb": -2.5,
    }
    idioms_df = create_word_table(spark, custom_idioms, "valence").toDF(
        "phrase", "valence"
    )
    expected_sums = {
        "dead good grief": 2.0,
        "dead good riddance": -3.0,
        "dead": 0,
        "good, the bomb": -0.6,
    }
    scored = score_with_phrases(
        texts(spark, expected_sums).coalesce(1), *words, idioms_df
    )
    assert_rows_equal(
        scored, [(text, squeeze(total)) for text, total in expected_sums.items()]
    )


def test_reads_published_lexicon_format(spark, tmp_path):
    lexicon_path = tmp_path / "lexicon.txt"
    lexicon_path.write_text('Good\t2.0\t0.9\t[2, 1, 3]\ngood\t1.0\n\n":(\t-2.2\n')
    assert_rows_equal(
        read_lexicon(spark, str(lexicon_path)), [("good", 1.5), ('":(', -2.2)]
    )


def test_default_lexicon_distinguishes_positive_and_negative_text(spark):
    scored = load_scorer(spark).score(
        texts(spark, ["I really love it", ":( don't love it"])
    )
    positive_score, negative_score = (row.compound for row in scored.collect())
    assert positive_score > 0.5 > -0.5 > negative_score
