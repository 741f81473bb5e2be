"""Column expressions for matching and extracting words, hashtags and sentences in raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sha2,
    split,
    transform,
    unhex,
)

WORD_CHARACTER = r"[\p{L}\p{Nd}_]"

# Java regex lookbehind only works on full code points if the pattern itself contains a
# supplementary (non-BMP) character, so this version of the character class includes one.
_WORD_CHARACTER_BEHIND = r"[\p{L}\p{Nd}_" + "\N{MATHEMATICAL BOLD CAPITAL A}]"

_WHOLE_WORD = rf"\Q%1$s\E(?!{WORD_CHARACTER})(?<!{_WORD_CHARACTER_BEHIND}\Q%1$s\E)"
_HASHTAG = f"#(?<!{_WORD_CHARACTER_BEHIND}#)({WORD_CHARACTER}+)"
_SENTENCE_BREAK = r"\n|\p{IsWhite_Space}(?<=[.!?](?s:.))"


def contains_term(text: Column | str, term: Column) -> Column:
    """Check whether the text contains the literal term as a whole word, ignoring case.

    "#Happy!" and "@happy" match "happy"; "unhappy" does not. An empty term matches nothing.
    """
    escaped_term = replace(lower(term), lit(r"\E"), lit(r"\E\\E\Q"))
    return (term != "") & rlike(lower(text), format_string(_WHOLE_WORD, escaped_term))


def extract_whole_word_matches(text: Column | str, pattern: str) -> Column:
    """Extract all whole-word matches of a pattern, including overlapping ones."""
    whole_word_pattern = (
        rf"(?<!{_WORD_CHARACTER_BEHIND})(?=({pattern})(?!{WORD_CHARACTER}))"
    )
    return regexp_extract_all(text, lit(whole_word_pattern), 1)


def words(text: Column | str) -> Column:
    """Extract words (maximal sequences of word characters) in order."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)


def extract_hashtags(text: Column | str) -> Column:
    """Extract distinct hashtags, lowercased and without the leading "#"."""
    return array_distinct(transform(regexp_extract_all(text, lit(_HASHTAG), 1), lower))


def split_sentences(text: Column | str) -> Column:
    """Split text on newlines and on whitespace that follows ".", "!" or "?"."""
    return split(text, _SENTENCE_BREAK)


def strip_links_and_mentions(text: Column | str) -> Column:
    """Remove URLs and @mentions, which carry no sentiment."""
    return regexp_replace(text, rf"https?://\S+|@{WORD_CHARACTER}+", " ")


def digest(text: Column | str) -> Column:
    """Return a SHA-256 hash for equality comparisons, to avoid shuffling the full text."""
    return unhex(sha2(text, 256))
