"""Tests for sequence packing: token preservation, window utilization and tokenizer parity."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodline.llm import jobs, packing
from moodline.llm.tokenizing import Encoder
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(jobs.tokenizer_file()).read_text())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


PARTS = [*" \n\t\r\x0b\x1c\x85\xa0  　᠎", "  ", "'s", "a", "é", "я", "7", *"!,."]
TEXTS = st.lists(st.sampled_from([*PARTS, "<|endoftext|>"]) | st.text(max_size=3)).map(
    "".join
)


@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert list(map(numbers, encoded)) == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (encoded,) = (
        Encoder(path.read_text()).encode(pa.array(["Hello,  World"])).to_pylist()
    )
    assert numbers(encoded) == encode_token_ids(
        Tokenizer.from_file(str(path)), "Hello,  World"
    )


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4),
    st.integers(0, 70),
)
def test_best_fit_matches_brute_force_subset_sum(available, capacity):
    choices = product(
        *(range(0, n * length + 1, length) for length, n in available.items())
    )
    selected = packing.find_best_fit(available.items(), capacity)
    assert sum(selected.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )
    assert selected <= Counter(available)


def packed_window_lengths(lengths, max_slack):
    pieces = [
        packing.Piece(n, n, length, 0, bytes(4 * length))
        for n, length in enumerate(lengths)
    ]
    windows = packing.fill_windows(
        pieces, packing.PiecePool(20, max_slack), pool_windows=100
    )
    return [sorted(piece.length for piece in window) for window in windows]


def test_prefers_exact_fit_over_greedy_without_splitting():
    assert packed_window_lengths([10, 9, 6, 4, 8, 3], max_slack=0) == [
        [4, 6, 10],
        [3, 8, 9],
    ]


def test_splits_pieces_only_when_max_slack_is_exceeded():
    assert packed_window_lengths([12] * 5, max_slack=8) == [[12]] * 5
    assert list(map(sum, packed_window_lengths([12] * 5, max_slack=0))) == [20] * 3


def test_edge_case_documents_round_trip(odd, tokenizer):
    pieces = packing.pack(
        odd, jobs.tokenizer_file(), capacity=100, pool_windows=2
    ).collect()
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.row_id, piece.doc_id, piece.doc_tokens]
        assert piece.start == len(token_ids)
        token_ids += numbers(piece.ids)
    tokenized = [
        (doc_id, encode_token_ids(tokenizer, text) + [0])
        for doc_id, text, *_ in edge_case_rows()
    ]
    expected = [(doc_id, len(ids), ids) for doc_id, ids in tokenized]
    assert_rows_equal(
        [(doc_id, size, ids) for (_, doc_id, size), ids in ids_by_doc.items()], expected
    )
    assert max(sequence_lengths(pieces)) == 100


def test_sample_is_packed_with_minimal_padding(spark, sample, sample_rows, tokenizer):
    pieces = jobs.pack_documents(spark, sample).collect()
    ids = {
        row.doc_id: encode_token_ids(tokenizer, row.text) + [0] for row in sample_rows
    }
    offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        offsets[piece.doc_id] += piece.length
        expected_ids = np.array(
            ids[piece.doc_id][piece.start : offsets[piece.doc_id]], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
    assert offsets == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert np.mean(sequence_lengths(pieces)) > 0.99 * 1024


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    for text, expected in [
        ("a a a", [64, 257, 257, 0]),
        ("a a", [64, 257, 0, 9, 9, 9, 9, 9]),
    ]:
        pieces = packing.pack(
            documents(spark, [text]), jobs.tokenizer_file(), capacity=8
        )
        (sequence,) = packing.assemble_sequences(pieces, capacity=8, pad_id=9).collect()
        assert numbers(sequence.ids) == expected


def test_empty_input_returns_no_pieces(empty):
    assert packing.pack(empty, jobs.tokenizer_file()).collect() == []
