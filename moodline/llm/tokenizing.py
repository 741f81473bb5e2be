"""Encode batches of text to token ids using a pretrained tokenizer file."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from moodline.llm.words import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    lookup_indices,
)

ID_TYPE = np.dtype("<u4")

# Lookup table: whether each byte value can be the last byte of a UTF-8 whitespace character.
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

_MAX_CACHE_BYTES = 20 * 1024 * 1024
_WORDS_PER_CALL = 200


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    A byte-level tokenizer never merges a non-whitespace character with a following space, or a
    letter with a comma or period. Texts are split at those boundaries and each distinct word is
    encoded once, which is several times faster. A bounded cache holds words across calls. Other
    tokenizer types receive unsplit texts. ``definition`` is the JSON content of a tokenizer file.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._by_word = _splits_at_spaces(json.loads(definition))
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as little-endian uint32 into one binary value."""
        if not self._by_word:
            ids = self._encode(texts.to_pylist(), is_pretokenized=False)
            return pa.array(
                [np.array(text_ids, ID_TYPE).tobytes() for text_ids in ids], pa.binary()
            )
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_MAY_END_SPACE[data[:-1]]
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(",")) | (data[1:] == ord("."))
        )
        is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return unflatten_bytes(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        n_cached = len(self._known_words)
        indices = lookup_indices(distinct_words, self._known_words)
        cache_misses = np.flatnonzero(indices == n_cached)
        indices[cache_misses] = n_cached + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = [
            strings[i : i + _WORDS_PER_CALL]
            for i in range(0, len(strings), _WORDS_PER_CALL)
        ]
        ids = np.fromiter(
            chain.from_iterable(self._encode(batches, is_pretokenized=True)), ID_TYPE
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
        )
        return unflatten_bytes(ids, token_offsets * ID_TYPE.itemsize)

    def _encode(self, inputs: list, is_pretokenized: bool) -> list[list[int]]:
        options = {"is_pretokenized": is_pretokenized, "add_special_tokens": False}
        return [
            self._tokenizer.encode_batch_fast([sequence], **options)[0].ids
            for sequence in inputs
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch(r"[\w<|>\[\]/]+", token["content"], re.ASCII)
            and not token["rstrip"]
            for token in definition.get("added_tokens", [])
        )
    )
