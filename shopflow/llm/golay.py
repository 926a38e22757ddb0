"""Nearest codewords of the binary Golay code of length 23.

The code is perfect: every 23-bit value is at most 3 bits from exactly one codeword.
Values one bit apart therefore share a codeword if one side names its nearest and the
other side all those within 4 bits, of which there are at most 6.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b110001110101


def _remainder(value: int) -> int:
    for shift in range(LENGTH - 12, -1, -1):
        if value >> (shift + 11) & 1:
            value ^= GENERATOR << shift
    return value


@cache
def _errors() -> np.ndarray:
    """For each remainder: the error of at most 3 bits, then those of 4 bits (repeating the first where none)."""
    ones = [_remainder(1 << i) for i in range(LENGTH)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for places in combinations(range(LENGTH), weight):
            remainder = 0
            for i in places:
                remainder ^= ones[i]
            found[remainder].append(sum(1 << i for i in places))
    most = max(map(len, found))
    return np.array([x + x[:1] * (most - len(x)) for x in found], np.int64)


@cache
def _remainders() -> np.ndarray:
    """The remainder of each 23-bit value."""
    out = np.zeros(1, np.int64)
    for i in range(LENGTH):
        out = np.concatenate((out, out ^ _remainder(1 << i)))
    return out


def codewords(values: np.ndarray) -> np.ndarray:
    """A row for each value: its nearest codeword, then the others within 4 bits, repeated to equal length.

    Codewords are given by number, their upper 12 bits.
    """
    return (values[:, None] ^ _errors()[_remainders()[values]]) >> 11
