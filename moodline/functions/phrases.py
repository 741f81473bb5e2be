"""Scoring rules for multi-word phrases, extending :mod:`moodline.functions.valence`.

Consecutive whole tokens that match a phrase are merged into one token. Idioms then behave as
regular lexicon entries and "kind of" as a regular modifier, so "not the bomb" is negated and the
"kind" in "kind of" is not scored as positive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, element_at, lit, when

from moodline.functions import valence

# Idioms and their valences from the published VADER model.
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "yeah right": -2.0,
}

# Phrases that modify a following word. "at least" and "very least" only stop "least" from negating.
RULE_PHRASES = {
    "kind of": "dampener",
    "sort of": "dampener",
    "just enough": "dampener",
    "never so": "superlative",
    "never this": "superlative",
    "least": "least",
    "at least": "neutral",
    "very least": "neutral",
}

# Multipliers for a superlative such as "never so" one, two and three tokens before the hit.
SUPERLATIVE_BY_DISTANCE = (1.5, 1.25, 1.0)


def adjusted(hit: Column) -> Column:
    """Return a hit's final valence, with phrase rules and a boost for all-caps degree modifiers."""

    def apply_modifier(value: Column, modifier: Column) -> Column:
        kind, distance = modifier.kind, modifier.distance
        is_negation = (kind == "negator") | ((kind == "least") & (distance == 1))
        superlative_factor = element_at(lit(list(SUPERLATIVE_BY_DISTANCE)), distance)
        gain = (
            valence.DEGREE_GAIN + modifier.shouted.cast("int") * valence.CAPITALS_GAIN
        )
        return (
            when(is_negation, value * valence.NEGATION_FACTOR)
            .when(kind == "superlative", value * superlative_factor)
            .otherwise(value + valence.degree_adjustment(value, modifier, gain))
        )

    value = aggregate(hit.modifiers, valence.apply_caps_emphasis(hit), apply_modifier)
    return value * valence.contrast_factor(hit)
