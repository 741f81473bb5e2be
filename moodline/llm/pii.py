"""Detect PII with Snowball-style pattern bootstrapping (Agichtein and Gravano, 2000).

Validated email addresses, IP addresses, card numbers and phone numbers are the seeds. Their context
words and shapes form patterns. Each pattern is scored by the instances it extracts. Trusted
patterns propagate their confidence to identifiers that no recogniser matches, which can in turn
support new patterns. The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    max_by,
    nullif,
    product,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from moodline.llm.frames import salted_join, text_or_empty
from moodline.llm.spans import find_all, let, replace_spans
from moodline.operators.tuning import is_broadcastable, join_lookup, unique_column_name
from moodline.session import stage


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        weighted = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
        total = aggregate(
            weighted, lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
        )
        return length(digits).between(12, 19) & (total % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The regex and validator for each PII kind. The lookbehinds and possessive quantifiers do not
# change what matches; they prevent quadratic backtracking and stack overflows on long inputs.
RECOGNISERS: Mapping[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}

# Fallback kind for values extracted by patterns with no majority kind.
GENERIC_KIND = "identifier"

# Keywords that precede identifiers with no fixed format, by kind.
CUES = {"secret": ("apikey", "passwd", "password", "secret", "token")}

# Candidate identifiers, subject to a length check: alphanumeric runs joined by single separators
# that either contain a digit or an @, or follow a country code and an area code.
_RUN_START = (
    r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][-._/+@])(?=(?:[A-Za-z]++[-._/+]?)*+[0-9@])"
)
_DIALLING_CODES = r"\+[0-9]{1,3}+\x20?\([0-9]{1,5}+\)\x20?(?=[0-9])"
_CANDIDATE = (
    rf"(?:{_DIALLING_CODES}|{_RUN_START})[A-Za-z0-9]++(?:[-._/+@][A-Za-z0-9]++)*+"
)
_CANDIDATE_CHARS = range(6, 257)
_CONTEXT_CHARS = 48
_CONTEXT_WORD = r"(\p{L}++)"


@dataclass(frozen=True)
class Bootstrap:
    """Settings and thresholds for pattern bootstrapping.

    A pattern's confidence is the total confidence of its distinct instances divided by their count
    plus one. It is trusted once it reaches ``min_confidence`` and ``min_support`` accepted
    instances, and takes the kind that contributes most of that total. ``cues`` are always trusted.

    When most candidates are seeds, even "the" would reach that confidence, so a context must also
    be informative: its rarest word must occur next to a candidate ``min_lift`` times as often as
    the average word does, or in at least half of its occurrences.
    """

    iterations: int = 5
    min_confidence: float = 0.7
    min_support: int = 3
    min_lift: float = 10.0
    cues: Mapping[str, Sequence[str]] = field(default_factory=lambda: CUES)


def _text_key() -> Column:
    """Build a join key from the text hash, plus ``doc_id`` to avoid skew from duplicate texts."""
    return concat_ws(":", F.hex(xxhash64(text_or_empty())), "doc_id")


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return (text_key, start, end, value, patterns) for each recognised or candidate identifier.

    ``kind`` names the recogniser that matched and is null for candidates. Candidates that overlap
    a recognised mention are dropped.
    """
    text = col("text")

    def find_matches(
        kind: str | None, pattern: str, validator: Callable[[Column], Column]
    ) -> Column:
        valid = F.filter(
            find_all(text, pattern, _CONTEXT_CHARS), lambda m: validator(m["value"])
        )
        return transform(valid, lambda m: m.withField("kind", lit(kind).cast("string")))

    def is_candidate(value: Column) -> Column:
        return length(value).between(_CANDIDATE_CHARS[0], _CANDIDATE_CHARS[-1])

    matches = [
        find_matches(kind, *recogniser) for kind, recogniser in RECOGNISERS.items()
    ]
    matches.append(find_matches(None, _CANDIDATE, is_candidate))
    mentions = (
        docs.filter(text_or_empty().rlike("[0-9@]"))
        .select(_text_key().alias("text_key"), text_or_empty().alias("text"))
        .select("text_key", inline(concat(*matches)))
        .distinct()
    )

    def running_window(*order_by: Column) -> Window:
        window = Window.partitionBy("text_key").orderBy(
            *order_by, col("kind").asc_nulls_last()
        )
        return window.rowsBetween(Window.unboundedPreceding, 0)

    start = col("start")
    end = col("end")
    is_known = col("kind").isNotNull()
    prev_known_end = F.max(when(is_known, end)).over(running_window(start))
    next_known_start = F.min(when(is_known, start)).over(running_window(start.desc()))
    overlaps = coalesce((prev_known_end > start) | (next_known_start < end), lit(False))
    return (
        mentions.withColumn("overlaps", overlaps)
        .filter(is_known | ~col("overlaps"))
        .select(
            "text_key",
            "start",
            "end",
            "value",
            "kind",
            _extract_patterns().alias("patterns"),
        )
    )


def _extract_patterns() -> Column:
    """Build a mention's patterns: previous word, previous two words, adjacent words and shape."""
    word = _CONTEXT_WORD
    separators = r"[^\p{L}\p{N}\n]*+"
    before = lower("before")
    after = lower("after")

    def extract(context: Column, pattern: str) -> Column:
        return nullif(regexp_extract(context, pattern, 1), lit(""))

    prev_word = extract(before, rf"{word}{separators}\z")
    shape = regexp_replace(regexp_replace("value", "[0-9]", "9"), "[A-Za-z]+", "a")
    patterns = [
        concat(prev_word, lit(" _")),
        concat(
            extract(before, rf"{word}{separators}{word}{separators}\z"),
            lit(" "),
            prev_word,
            lit(" _"),
        ),
        concat(prev_word, lit(" _ "), extract(after, rf"\A{separators}{word}")),
        concat(lit("<"), shape, lit(">")),
    ]
    return array_compact(array(*patterns))


def count_context_words(docs: DataFrame) -> DataFrame:
    """Return each possible context ``word`` with its corpus frequency, ``n_uses``."""
    words = regexp_extract_all(lower(text_or_empty()), lit(_CONTEXT_WORD))
    return (
        docs.select(explode(words).alias("word"))
        .filter(length("word") <= _CONTEXT_CHARS)
        .groupBy("word")
        .agg(count("*").alias("n_uses"))
    )


def score_graph(
    mentions: DataFrame,
    word_counts: DataFrame,
    seeds: DataFrame | None = None,
    settings: Bootstrap = Bootstrap(),
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted (pattern, kind, confidence) and accepted (value, kind, confidence) rows.

    The graph links each pattern to its distinct values in the materialized ``mentions``, so
    duplicate texts add no evidence. Seeds have confidence 1. Any other value gets the probability
    that at least one of its trusted patterns is correct. Iteration stops early once no value is
    added. ``word_counts`` is the materialized output of :func:`count_context_words`.
    """
    pairs = mentions.select(explode("patterns").alias("pattern"), "value")
    edges = stage(pairs.groupBy("pattern", "value").agg(count("*").alias("n_mentions")))
    informative_patterns = stage(
        _filter_informative_patterns(edges, word_counts, settings)
    )
    informative_edges = stage(
        join_lookup(edges, informative_patterns, "pattern", spread_by="value")
    )
    known = mentions.select("value", "kind")
    known = (
        known.unionByName(seeds.select("value", "kind")) if seeds is not None else known
    )
    known = known.dropna().groupBy("value").agg(F.min("kind").alias("kind"))
    instances = known = stage(known.withColumn("confidence", lit(1.0)))
    trusted = cues = _cue_patterns(mentions, settings.cues)

    n_accepted = known.count()
    for _ in range(settings.iterations):
        candidates = _select_trusted_patterns(
            informative_edges, instances, settings
        ).unionByName(cues)
        trusted = stage(_resolve_kinds(candidates, "pattern", F.max("confidence")))
        extracted = join_lookup(edges, trusted, "pattern", spread_by="value")
        learned = _resolve_kinds(extracted, "value", 1 - product(1 - col("confidence")))
        instances = stage(known.unionByName(learned.join(known, "value", "anti")))
        n_previous = n_accepted
        n_accepted = instances.count()
        if n_accepted == n_previous:
            break
    return trusted, instances


def _filter_informative_patterns(
    edges: DataFrame, word_counts: DataFrame, settings: Bootstrap
) -> DataFrame:
    """Keep patterns with enough support and lift. Shapes have no words, so only need support."""
    n_words = word_counts.agg(F.sum("n_uses")).first()[0] or 1
    base_rate = edges.select("value").distinct().count() / n_words
    pattern_words = (
        edges.groupBy("pattern")
        .agg(count("*").alias("n_values"), F.sum("n_mentions").alias("n_mentions"))
        .filter(col("n_values") >= settings.min_support)
        .withColumn("word", explode(split("pattern", " ")))
    )
    n_other_uses = greatest(F.min(col("n_uses") - col("n_mentions")), lit(0))
    return (
        join_lookup(
            stage(pattern_words), word_counts, "word", spread_by="pattern", how="left"
        )
        .groupBy("pattern", "n_values")
        .agg((col("n_values") / (col("n_values") + n_other_uses)).alias("share"))
        .filter(col("share") >= min(settings.min_lift * base_rate, 0.5))
        .select("pattern")
    )


def _cue_patterns(df: DataFrame, cues: Mapping[str, Sequence[str]]) -> DataFrame:
    rows = [struct(lit(f"{word} _"), lit(kind)) for kind in cues for word in cues[kind]]
    cue_array = array(*rows).cast("array<struct<pattern: string, kind: string>>")
    one_row = df.sparkSession.range(0, 1, numPartitions=1)
    return one_row.select(inline(cue_array), lit(1.0).alias("confidence"))


def _select_trusted_patterns(
    edges: DataFrame, instances: DataFrame, settings: Bootstrap
) -> DataFrame:
    evidence = F.sum("evidence")
    has_majority = F.round(2 * F.max("evidence") - evidence, 9) > 0
    return (
        join_lookup(edges, instances, "value", spread_by="pattern", how="left")
        .groupBy("pattern", "kind")
        .agg(count("*").alias("n"), F.sum("confidence").alias("evidence"))
        .groupBy("pattern")
        .agg(
            when(has_majority, max_by("kind", "evidence"))
            .otherwise(GENERIC_KIND)
            .alias("kind"),
            F.round(evidence / (F.sum("n") + 1), 9).alias("confidence"),
            F.sum(when(isnotnull("evidence"), col("n"))).alias("support"),
        )
        .filter(col("support") >= settings.min_support)
        .filter(col("confidence") >= settings.min_confidence)
        .drop("support")
    )


def _resolve_kinds(scored: DataFrame, key: str, confidence: Column) -> DataFrame:
    """Return one row per key with its highest-confidence kind, preferring non-generic kinds."""
    best = F.max(struct(col("kind") != GENERIC_KIND, "confidence", "kind"))
    return scored.groupBy(key).agg(
        best["kind"].alias("kind"), confidence.alias("confidence")
    )


def find_personal_data(
    docs: DataFrame,
    *,
    seeds: DataFrame | None = None,
    settings: Bootstrap = Bootstrap(),
    name: str = "spans",
) -> DataFrame:
    """Add a column ``name`` with each text's PII spans as (start, end, kind, learned).

    Offsets are in code points, end exclusive. Spans are sorted by start, then in the order of
    :data:`RECOGNISERS`. Recognised spans of different kinds may overlap; ``learned`` spans never
    overlap another span. ``seeds`` can supply additional known identifiers as (value, kind).

    Null or empty texts have no spans, and long texts are scanned in full. Duplicate rows and rows
    with a null id each get their spans. Ties between kinds go to the name that sorts last. An
    existing column ``name`` is overwritten, others are preserved, and empty input produces no rows.
    """
    mentions = stage(find_mentions(docs))
    _, accepted = score_graph(
        mentions, stage(count_context_words(docs)), seeds, settings
    )
    mention_spans = mentions.select("text_key", "start", "end", "value", "kind")
    candidates = mention_spans.filter(col("kind").isNull()).drop("kind")
    learned = join_lookup(
        candidates, accepted.drop("confidence"), "value", spread_by="text_key"
    )
    detected = mention_spans.dropna().withColumn("learned", lit(False))
    detected = detected.unionByName(learned.withColumn("learned", lit(True)))

    key_col = unique_column_name(docs, "_text_key")
    spans_col = unique_column_name(docs, f"{name}_listed")
    kind_rank = array_position(lit(list(RECOGNISERS)), col("kind")).alias("turn")
    sorted_spans = sort_array(
        collect_list(struct("start", kind_rank, "end", "kind", "learned"))
    )
    spans = transform(sorted_spans, lambda span: span.dropFields("turn")).alias(
        spans_col
    )
    spans_by_text = stage(detected.groupBy(col("text_key").alias(key_col)).agg(spans))
    keyed = docs.withColumn(key_col, _text_key())
    # Check the mention count: it bounds the span arrays' size, unlike the aggregated row count.
    if is_broadcastable(mentions):
        joined = keyed.join(broadcast(spans_by_text), key_col, "left")
    else:
        joined = salted_join(keyed, spans_by_text, key_col, "left")
    return joined.withColumn(name, coalesce(spans_col, array())).drop(
        key_col, spans_col
    )


def redact(
    docs: DataFrame,
    *,
    seeds: DataFrame | None = None,
    settings: Bootstrap = Bootstrap(),
) -> DataFrame:
    """Replace PII found by :func:`find_personal_data` in ``text`` with labels such as ``[EMAIL]``.

    All rows, other columns and null texts are preserved.
    """
    spans_col = unique_column_name(docs, "spans")
    annotated = find_personal_data(docs, seeds=seeds, settings=settings, name=spans_col)

    def format_label(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    redacted_text = replace_spans(
        col("text").cast("string"), col(spans_col), format_label
    )
    return annotated.withColumn("text", redacted_text).drop(spans_col)
