"""Fuzzy hashing with the binary Golay code, which has one codeword within Hamming distance 3 of every 23-bit word.

A word decodes to the 12-bit index of that codeword. Its 23 neighbours decode to the same index or, if the word is at
distance 3, to five additional ones. A word therefore has one or six indices, which include the decoded index of every
word at distance 1 (Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant
indexing", 2000).
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS, CHECK_BITS, RADIUS = 23, 11, 3

# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for k in range(max_flips + 1)
        for bits in combinations(range(width), k)
    ]


def _polynomial_remainder(word: int) -> int:
    while word.bit_length() > CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (
            word.bit_length() - GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


@cache
def _build_syndrome_table() -> list[list[int]]:
    """Map each syndrome to the XOR masks that turn a word's upper 12 bits into its indices, nearest codeword first."""
    by_syndrome = defaultdict(list)
    for error in bit_flip_masks(WORD_BITS, RADIUS + 1):
        by_syndrome[_polynomial_remainder(error)].append(error >> CHECK_BITS)
    return [by_syndrome[syndrome] for syndrome in range(1 << CHECK_BITS)]


def _syndrome(word: Column) -> Column:
    parity_masks = (
        sum(
            (_polynomial_remainder(1 << bit) >> check & 1) << bit
            for bit in range(WORD_BITS)
        )
        for check in range(CHECK_BITS)
    )
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << index)
        for index, mask in enumerate(parity_masks)
    )


def codeword_indices(word: Column) -> Column:
    """Return the indices of the codewords within Hamming distance 4 of a 23-bit word, nearest first."""
    corrections = F.from_json(
        F.lit(json.dumps(_build_syndrome_table())), "array<array<bigint>>"
    )[_syndrome(word)]
    return F.transform(
        corrections, lambda mask: F.shiftright(word, CHECK_BITS).bitwiseXOR(mask)
    )
