"""Fuzzy hashing with the perfect binary Golay code (Berkovich and El-Qawasmeh, 2000).

Each 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a word and its 23
neighbours gives the codewords within distance 4, of which there are either one or six. Two words that differ in at
most two bits have overlapping neighbourhoods, so they share one of these codewords.
"""

import json
from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. Codewords are multiples of this polynomial, indexed by their top 12 bits.
_GENERATOR = 0b110001110101


def _syndrome(word: int) -> int:
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        if word >> bit & 1:
            word ^= _GENERATOR << bit - _CHECK_BITS
    return word


@cache
def _index_corrections() -> str:
    """Return a JSON lookup table from each syndrome to the index XOR masks of its errors of up to four bits."""
    corrections = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(WORD_BITS), weight):
            error = sum(1 << bit for bit in bits)
            corrections[_syndrome(error)].append(error >> _CHECK_BITS)
    return json.dumps(corrections, separators=(",", ":"))


def nearby_indices(word: Column) -> Column:
    """Return the indices of the codewords within Hamming distance 4 of a 23-bit word."""
    syndrome = F.lit(0)
    for check_bit in range(_CHECK_BITS):
        parity_mask = sum(
            (_syndrome(1 << bit) >> check_bit & 1) << bit for bit in range(WORD_BITS)
        )
        syndrome += F.shiftleft(
            F.bit_count(word.bitwiseAND(parity_mask)).bitwiseAND(1), check_bit
        )
    corrections = F.from_json(F.lit(_index_corrections()), "array<array<bigint>>")[
        syndrome
    ]
    return F.transform(
        corrections,
        lambda correction: F.shiftright(word, _CHECK_BITS).bitwiseXOR(correction),
    )
