"""Pure-Python reference implementation of the scoring and matching rules, used to verify jobs."""

import math
import string

import regex

from tests.support import LEXICON, RULE_WORDS


def sign(value):
    return (value > 0) - (value < 0)


def tokens(text, lexicon=LEXICON):
    raw_tokens = regex.split(r"\p{White_Space}+", text)
    stripped = [
        t if t.lower() in lexicon else t.strip(string.punctuation) for t in raw_tokens
    ]
    return [token for token in stripped if len(token) >= 2]


def values(text, lexicon=LEXICON):
    """Return the rule-adjusted valence of each token, or 0 for tokens not in the lexicon."""
    cased_tokens = tokens(text, lexicon)
    words = [token.lower() for token in cased_tokens]
    valences = []
    for index, word in enumerate(words):
        valence = lexicon.get(word, 0.0)
        if cased_tokens[index].isupper() and not all(
            token.isupper() for token in cased_tokens
        ):
            valence += sign(valence) * 0.733
        for prev_word, weight in zip(reversed(words[:index]), (1, 0.95, 0.9)):
            kind = RULE_WORDS.get(prev_word)
            valence += (
                {"booster": 1, "dampener": -1}.get(kind, 0)
                * sign(valence)
                * 0.293
                * weight
            )
            valence *= -0.74 if kind == "negator" else 1
        if "but" in words:
            valence *= 1 + 0.5 * sign(index - words.index("but"))
        valences.append(valence)
    return valences


def punctuation_boost(text, lexicon=LEXICON):
    if abs(sum(values(text, lexicon))) <= 1e-9:
        return 0
    n_question_marks = text.count("?")
    return min(text.count("!"), 4) * 0.292 + {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(
        n_question_marks, 0.96
    )


def squeeze(total):
    return round(total / math.sqrt(total * total + 15), 4)


def compound(text, lexicon=LEXICON):
    total = sum(values(text, lexicon))
    return squeeze(total + sign(total) * punctuation_boost(text, lexicon))


def sentiment(text):
    return (compound(text) + 1) / 2


def shares(text):
    """Return the negative, neutral and positive proportions of the text."""
    valences = values(text)
    pos = sum(v + 1 for v in valences if v > 0)
    neg = sum(1 - v for v in valences if v < 0)
    pos, neg = pos + punctuation_boost(text) * (
        pos - neg > 1e-9
    ), neg + punctuation_boost(text) * (neg - pos > 1e-9)
    total = pos + neg + valences.count(0) or 1
    return neg / total, valences.count(0) / total, pos / total


def mentions(text, term):
    padded = f"\0{text.lower()}\0"
    term_lower = term.lower()
    offsets = [
        i
        for i in range(1, len(padded) - len(term_lower))
        if padded.startswith(term_lower, i)
    ]
    adjacent_chars = [padded[i - 1] + padded[i + len(term_lower)] for i in offsets]
    return bool(term_lower) and any(
        not regex.search(r"[\p{L}\p{Nd}_]", pair) for pair in adjacent_chars
    )
