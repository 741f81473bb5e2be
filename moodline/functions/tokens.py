"""Tokenization and lexicon lookup.

This step runs on Arrow batches rather than in the JVM. Spark map lookups are linear scans, so the
native alternative is to explode, join and regroup the tokens, which needs a shuffle and is
stateful in streaming queries. The scoring rules are in :mod:`moodline.functions.valence`.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTRAST_WORD = "but"
MAX_MODIFIER_DISTANCE = 3

_TEXT_ANALYSIS_SCHEMA = """
    n_tokens int, n_exclamations int, n_questions int,
    hits array<struct<
        token_no: int, token: string, valence: double, shouted: boolean, clause: int,
        modifiers: array<struct<distance: int, kind: string, shouted: boolean>>>>"""


def _split(texts: pa.Array) -> pa.ListArray:
    """Split on Unicode whitespace, using a regex if Arrow's fast path would split on 0x1C-0x1F."""
    raw_bytes = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    if ((raw_bytes >= 0x1C) & (raw_bytes <= 0x1F)).any():
        return pc.split_pattern_regex(texts, r"[\t-\r\x{85}\p{Z}]+")
    return pc.utf8_split_whitespace(texts)


def _lower(tokens: pa.Array) -> pa.Array:
    """Lowercase as Spark does, falling back to Python for the two letters where Arrow differs."""
    needs_fallback = pc.match_substring_regex(tokens, "[İΣ]")
    lowered = pa.array(
        [token.lower() for token in tokens.filter(needs_fallback).to_pylist()],
        tokens.type,
    )
    return pc.replace_with_mask(pc.utf8_lower(tokens), needs_fallback, lowered)


def _lookup_field(words: pa.Array, vocabulary: pa.StructArray, field: str) -> pa.Array:
    """Look up ``field`` (valence or kind) for each word, returning null where it is missing."""
    entries = vocabulary.filter(vocabulary.field(field).is_valid())
    return entries.field(field).take(pc.index_in(words, entries.field("token")))


def _lookup_valences(
    words: pa.Array, vocabulary: pa.StructArray, timestamps: np.ndarray | None
) -> pa.Array:
    """Look up each word's valence, as of its timestamp if ``timestamps`` is given."""
    if timestamps is None:
        return _lookup_field(words, vocabulary, "valence")
    entries = vocabulary.filter(vocabulary.field("since").is_valid())
    valid_from, time_idx = np.unique(entries.field("since"), return_inverse=True)

    def get_base_keys(tokens: pa.Array) -> np.ndarray:
        token_idx = pc.index_in(tokens, entries.field("token")).fill_null(-1)
        return np.asarray(token_idx, np.int64) * len(valid_from)

    keys, entry_idx = np.unique(
        get_base_keys(entries.field("token")) + time_idx, return_index=True
    )
    base_keys = get_base_keys(words)
    start, end = keys.searchsorted(
        [base_keys, base_keys + valid_from.searchsorted(timestamps, "right")]
    )
    return (
        entries.field("valence")
        .take(entry_idx)
        .take(pa.array(end - 1, mask=end == start))
    )


def _build_list_array(
    parent_idx: np.ndarray, n_lists: int, items: pa.Array
) -> pa.ListArray:
    """Group items into one list per parent. Items must be sorted by parent index."""
    offsets = np.searchsorted(parent_idx, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def _build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class _Tokens(NamedTuple):
    """Columnar tokens for a batch of texts. Arrays have one element per token unless noted."""

    spellings: pa.Array  # lowercased dictionary values, one per distinct raw token
    spelling: np.ndarray  # index into spellings
    row: np.ndarray
    number: np.ndarray  # 1-based position within the text
    shouted: np.ndarray
    counts: np.ndarray  # token count per text
    moments: (
        np.ndarray | None
    )  # one timestamp per spelling, for point-in-time valence lookups

    def having(self, per_spelling: pa.Array) -> np.ndarray:
        """Expand per-spelling values to one value per token."""
        return np.asarray(per_spelling)[self.spelling]


def _token_positions(
    row_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's 1-based position within its text, and the token count per text."""
    counts = np.bincount(row_idx, minlength=n_texts).astype(np.int32)
    return (np.arange(len(row_idx)) - (np.cumsum(counts) - counts)[row_idx] + 1).astype(
        np.int32
    ), counts


def _tokenize(
    texts: pa.Array, vocabulary: pa.StructArray, timestamps: pa.Array | None
) -> _Tokens:
    """Tokenize texts, normalizing once per distinct token, or per occurrence with timestamps."""
    token_lists = _split(texts)
    row_idx = np.asarray(pc.list_parent_indices(token_lists))
    if timestamps is None:
        encoded = token_lists.flatten().dictionary_encode()
        raw_tokens = encoded.dictionary
        raw_idx = np.asarray(encoded.indices)
    else:
        raw_tokens = token_lists.flatten()
        raw_idx = np.arange(len(row_idx))
        timestamps = np.asarray(timestamps)[row_idx]
    in_lexicon = _lookup_valences(_lower(raw_tokens), vocabulary, timestamps).is_valid()
    trimmed = pc.if_else(
        in_lexicon, raw_tokens, pc.ascii_trim(raw_tokens, string.punctuation)
    )

    is_token = np.asarray(pc.utf8_length(trimmed))[raw_idx] >= 2
    spelling_idx = raw_idx[is_token]
    row_idx = row_idx[is_token]
    positions, counts = _token_positions(row_idx, len(texts))
    is_upper = np.asarray(pc.utf8_is_upper(trimmed))[spelling_idx]
    is_mixed_case = np.bincount(row_idx[is_upper], minlength=len(texts)) < counts
    is_emphasized = is_upper & is_mixed_case[row_idx]
    return _Tokens(
        _lower(trimmed),
        spelling_idx,
        row_idx,
        positions,
        is_emphasized,
        counts,
        timestamps,
    )


def _find_phrases(tokens: _Tokens, phrases: pa.Array) -> Iterator[tuple[int, int, int]]:
    """Yield (start token, length, phrase index) for non-overlapping, leftmost-longest matches."""
    parts = pc.split_pattern(phrases, " ")
    starts = np.flatnonzero(
        tokens.having(pc.is_in(tokens.spellings, pc.list_element(parts, 0)))
    )
    n_remaining = tokens.counts[tokens.row[starts]] - tokens.number[starts] + 1
    longest_matches = {}
    for length in np.unique(pc.list_value_length(parts)).tolist():
        candidates = starts[n_remaining >= length]
        words = [
            tokens.spellings.take(tokens.spelling[candidates + i])
            for i in range(length)
        ]
        indices = pc.index_in(pc.binary_join_element_wise(*words, " "), phrases)
        matches = zip(
            candidates[np.asarray(indices.is_valid())].tolist(),
            indices.drop_null().to_pylist(),
        )
        longest_matches |= {
            start: (length, phrase_idx) for start, phrase_idx in matches
        }
    prev_end = 0
    for start, (length, phrase_idx) in sorted(longest_matches.items()):
        if start >= prev_end:
            yield start, length, phrase_idx
            prev_end = start + length


def _merge_phrases(tokens: _Tokens, vocabulary: pa.StructArray) -> _Tokens:
    """Merge consecutive whole tokens that match a multi-word vocabulary entry into one token."""
    entries = vocabulary.field("token")
    phrases = entries.filter(pc.match_substring(entries, " "))
    spelling_idx = tokens.spelling.copy()
    is_emphasized = tokens.shouted.copy()
    keep_mask = np.ones(len(spelling_idx), bool)
    for start, length, phrase_idx in _find_phrases(tokens, phrases):
        spelling_idx[start] = len(tokens.spellings) + phrase_idx
        is_emphasized[start] = is_emphasized[start : start + length].all()
        keep_mask[start + 1 : start + length] = False
    row_idx = tokens.row[keep_mask]
    spellings = pa.concat_arrays([tokens.spellings, phrases])
    positions, counts = _token_positions(row_idx, len(tokens.counts))
    return _Tokens(
        spellings,
        spelling_idx[keep_mask],
        row_idx,
        positions,
        is_emphasized[keep_mask],
        counts,
        None,
    )


def _assign_clauses(tokens: _Tokens, hit_idx: np.ndarray) -> np.ndarray:
    """Return -1 for hits before their text's first contrast word, 1 for hits after it, else 0."""
    contrast_idx = np.flatnonzero(
        tokens.having(pc.equal(tokens.spellings, CONTRAST_WORD))
    )
    rows, first_idx = np.unique(tokens.row[contrast_idx], return_index=True)
    contrast_pos_by_row = np.zeros_like(tokens.counts)
    contrast_pos_by_row[rows] = tokens.number[contrast_idx[first_idx]]
    contrast_pos = contrast_pos_by_row[tokens.row[hit_idx]]
    return np.sign(tokens.number[hit_idx] - contrast_pos) * (contrast_pos > 0)


def _find_modifiers(
    tokens: _Tokens, hit_idx: np.ndarray, kinds: pa.Array
) -> pa.ListArray:
    """Find modifiers up to ``MAX_MODIFIER_DISTANCE`` tokens before each hit in the same text."""
    distances = np.arange(1, MAX_MODIFIER_DISTANCE + 1, dtype=np.int32)
    preceding_idx = np.maximum(hit_idx[:, None] - distances, 0)
    is_modifier = (distances < tokens.number[hit_idx, None]) & tokens.having(
        kinds.is_valid()
    )[preceding_idx]
    (parent_idx, distance_idx), modifier_idx = (
        np.nonzero(is_modifier),
        preceding_idx[is_modifier],
    )
    modifiers = _build_struct_array(
        distance=distances[distance_idx],
        kind=kinds.take(tokens.spelling[modifier_idx]),
        shouted=tokens.shouted[modifier_idx],
    )
    return _build_list_array(parent_idx, len(hit_idx), modifiers)


def _analyze_batch(
    texts: pa.Array, tokens: _Tokens, vocabulary: pa.StructArray, keep_tokens: bool
) -> pa.StructArray:
    valences = _lookup_valences(tokens.spellings, vocabulary, tokens.moments)
    hit_idx = np.flatnonzero(tokens.having(valences.is_valid()))
    hits = _build_struct_array(
        token_no=tokens.number[hit_idx],
        token=tokens.spellings.take(tokens.spelling[hit_idx]),
        valence=valences.take(tokens.spelling[hit_idx]),
        shouted=tokens.shouted[hit_idx],
        clause=_assign_clauses(tokens, hit_idx),
        modifiers=_find_modifiers(
            tokens, hit_idx, _lookup_field(tokens.spellings, vocabulary, "kind")
        ),
    )
    fields = {
        "n_tokens": tokens.counts,
        "n_exclamations": pc.count_substring(texts, "!"),
        "n_questions": pc.count_substring(texts, "?"),
        "hits": _build_list_array(tokens.row[hit_idx], len(texts), hits),
    }
    if keep_tokens:
        fields["tokens"] = _build_list_array(
            tokens.row, len(texts), tokens.spellings.take(tokens.spelling)
        )
    return _build_struct_array(**fields)


def read(
    text: Column,
    vocabulary: Broadcast | Column,
    keep_tokens: bool = False,
    phrases: bool = False,
    moment: Column | None = None,
) -> Column:
    """Analyze text into a struct of lexicon ``hits``, counts and optional lowercased ``tokens``.

    Text is split on whitespace. Leading and trailing punctuation is stripped unless the raw token
    is in the lexicon (e.g. an emoticon). Tokens shorter than two characters are dropped.

    A hit is one occurrence of a lexicon token. ``shouted`` is true if it is in all caps and at
    least one other token is not. ``clause`` is -1 before the first "but", 1 after it and 0
    otherwise. ``modifiers`` lists the rule words among the three preceding tokens, nearest first.

    ``vocabulary`` contains (token, valence, kind) structs, either as a broadcast Arrow array of all
    entries or as a column of candidate entries for each row. If ``phrases`` is true, multi-word
    entries are matched as single tokens. If ``moment`` is given, valences are looked up as of that
    timestamp using each entry's ``since`` field.
    """
    is_joined = isinstance(vocabulary, Column)
    broadcast_vocabulary = None if is_joined else vocabulary

    def process_batch(texts: pa.Array, **kwargs: pa.Array) -> pa.Array:
        entries = (
            kwargs["entries"].flatten() if is_joined else broadcast_vocabulary.value
        )
        tokens = _tokenize(texts, entries, kwargs.get("moments"))
        tokens = _merge_phrases(tokens, entries) if phrases else tokens
        return _analyze_batch(texts, tokens, entries, keep_tokens)

    udf_kwargs = {"entries": vocabulary} if is_joined else {}
    udf_kwargs |= {} if moment is None else {"moments": moment}
    schema = (
        f"{_TEXT_ANALYSIS_SCHEMA}, tokens array<string>"
        if keep_tokens
        else _TEXT_ANALYSIS_SCHEMA
    )
    return arrow_udf(process_batch, schema)(text, **udf_kwargs)


def lookup_keys(text: Column | str) -> Column:
    """Return all vocabulary keys that :func:`read` may look up for this text."""
    raw_tokens = regexp_extract_all(lower(text), lit(r"\P{IsWhite_Space}+"), 0)
    trimmed = transform(raw_tokens, lambda token: btrim(token, lit(string.punctuation)))
    return array_union(raw_tokens, trimmed)


def extract_known_words(text: Column, known_words: Broadcast) -> Column:
    """Extract the lowercased words that appear in the broadcast ``known_words`` array."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        words = pc.split_pattern_regex(_lower(encoded.dictionary), r"[^\p{L}\p{Nd}_]+")
        is_known = pc.is_in(words.flatten(), known_words.value)
        token_idx = np.asarray(pc.list_parent_indices(words).filter(is_known))
        matches = _build_list_array(
            token_idx, len(words), words.flatten().filter(is_known)
        ).take(encoded.indices)
        row_idx = np.asarray(
            pc.list_parent_indices(token_lists).take(pc.list_parent_indices(matches))
        )
        return _build_list_array(row_idx, len(texts), matches.flatten())

    return arrow_udf(extract_batch, "array<string>")(text)
