"""Scoring rules that compute a text's sentiment from its lexicon hits.

Rules and weights follow the published VADER model (Hutto and Gilbert, ICWSM 2014).
They expect the fields returned by :func:`moodline.functions.tokens.read` as columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    element_at,
    get,
    least,
    lit,
    rint,
    signum,
    size,
    sqrt,
    when,
)

# Empirically derived VADER weights.
CAPITALS_GAIN = 0.733
DEGREE_GAIN = 0.293
DEGREE_BY_DISTANCE = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST_FACTOR = 0.5
AFTER_CONTRAST_FACTOR = 1.5
EXCLAMATION_GAIN = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_GAIN = 0.18
MANY_QUESTIONS_GAIN = 0.96
NORMALIZATION = 15

# Compound scores >= NEUTRAL_BAND are positive; scores <= -NEUTRAL_BAND are negative.
NEUTRAL_BAND = 0.05

# Floating-point tolerance: sums this close to zero come from valences that cancel out.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Rules:
    """Flags that enable or disable individual scoring rules."""

    capitals: bool = True
    degree: bool = True
    negation: bool = True
    contrast: bool = True
    punctuation: bool = True


ALL_RULES = Rules()


def degree_adjustment(
    value: Column, modifier: Column, gain: Column | float = DEGREE_GAIN
) -> Column:
    """Return the signed adjustment that a booster or dampener makes to ``value``."""
    direction = when(modifier.kind == "booster", 1.0).when(
        modifier.kind == "dampener", -1.0
    )
    weight = element_at(lit(list(DEGREE_BY_DISTANCE)), modifier.distance)
    return direction.otherwise(0.0) * signum(value) * gain * weight


def apply_caps_emphasis(hit: Column) -> Column:
    """Return the hit's valence, amplified if it has all-caps emphasis."""
    emphasized = hit.valence + signum(hit.valence) * CAPITALS_GAIN
    return when(hit.shouted, emphasized).otherwise(hit.valence)


def contrast_factor(hit: Column) -> Column:
    """Return the weight of the hit's clause, which is higher after "but" than before it."""
    return get(
        lit([BEFORE_CONTRAST_FACTOR, 1.0, AFTER_CONTRAST_FACTOR]), hit.clause + 1
    )


def adjusted(hit: Column, rules: Rules = ALL_RULES) -> Column:
    """Return the hit's valence after the all-caps, modifier and contrast rules, in that order."""

    def apply_modifier(value: Column, modifier: Column) -> Column:
        negated = value * NEGATION_FACTOR if rules.negation else value
        degree_adjusted = (
            value + degree_adjustment(value, modifier) if rules.degree else value
        )
        return when(modifier.kind == "negator", negated).otherwise(degree_adjusted)

    value = aggregate(
        hit.modifiers,
        apply_caps_emphasis(hit) if rules.capitals else hit.valence,
        apply_modifier,
    )
    return value * contrast_factor(hit) if rules.contrast else value


def n_negators(hit: Column) -> Column:
    """Count the negators among the three tokens before the hit."""
    return size(F.filter(hit.modifiers, lambda modifier: modifier.kind == "negator"))


def punctuation_gain() -> Column:
    """Return the magnitude that "!" and "?" add to a nonzero score, or null for null text."""
    n_questions = col("n_questions")
    question_gain = (
        when(n_questions <= 1, 0.0)
        .when(n_questions <= 3, n_questions * QUESTION_GAIN)
        .when(n_questions > 3, MANY_QUESTIONS_GAIN)
    )
    return (
        least("n_exclamations", lit(MAX_EXCLAMATIONS)) * EXCLAMATION_GAIN
        + question_gain
    )


def leaning(value: Column) -> Column:
    """Return the sign of a valence sum, or 0 if it is within ``_EPSILON`` of zero."""
    return when(value > _EPSILON, 1.0).when(value < -_EPSILON, -1.0).otherwise(0.0)


def compute_compound(
    hits: Column | str, value: Callable[[Column], Column], gain: Column
) -> Column:
    """Sum the hit values and punctuation gain, normalize to [-1, 1] and round to 4 decimals."""

    def normalize(total: Column) -> Column:
        raw_score = total + leaning(total) * gain
        return F.round(raw_score / sqrt(raw_score * raw_score + NORMALIZATION), 4)

    return aggregate(hits, lit(0.0), lambda acc, hit: acc + value(hit), normalize)


def compound(hits: Column | str = "hits", rules: Rules = ALL_RULES) -> Column:
    """Return a text's compound score in [-1, 1]."""
    gain = punctuation_gain() * int(rules.punctuation)
    return compute_compound(hits, lambda hit: adjusted(hit, rules), gain)


def rescale(compound_score: Column) -> Column:
    """Rescale a compound score from [-1, 1] to a sentiment in [0, 1], where 0.5 is neutral."""
    return (compound_score + 1) / 2


def to_fixed_point(compound_score: Column) -> Column:
    """Convert a compound score to a fixed-point integer for exact summation."""
    return rint(compound_score * 10_000).cast("int")


def polarity(
    compound_score: Column, threshold: Column | float = NEUTRAL_BAND
) -> Column:
    """Classify a compound score as positive (1), negative (-1) or within the neutral band (0)."""
    return (compound_score >= threshold).cast("int") - (
        compound_score <= -threshold
    ).cast("int")
