"""Lookup-table decoding of 23-bit words to nearby codewords of the perfect binary Golay code."""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def bit_flip_masks(n_bits: int, max_flips: int) -> list[int]:
    """Return all ``n_bits``-bit masks with at most ``max_flips`` bits set, fewest bits first."""
    bit_positions = (
        bits for n in range(max_flips + 1) for bits in combinations(range(n_bits), n)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_positions]


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is 0 only for codewords."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


class Decoder:
    """Decodes a word to the unique codeword within three bits, indexed by its first 12 bits."""

    def __init__(self) -> None:
        error_patterns = np.array(bit_flip_masks(WORD_BITS, 3))
        error_by_syndrome = error_patterns[np.argsort(syndromes(error_patterns))]
        flips = np.array(bit_flip_masks(WORD_BITS, 1))
        flipped_syndromes = np.arange(len(error_by_syndrome))[:, None] ^ syndromes(
            flips
        )
        self._to_nearby = (
            (error_by_syndrome[flipped_syndromes] ^ flips) >> _CHECK_BITS
        ).astype(np.int32)

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return the codeword indices of each word and its one-bit neighbours, one row per word.

        A row has at most six distinct values. Two words within Hamming distance 2 have a
        neighbour in common, so their rows share a value.
        """
        return (words[:, None] >> _CHECK_BITS).astype(np.int32) ^ self._to_nearby[
            syndromes(words)
        ]
