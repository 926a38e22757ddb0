"""Vectorised hashes of words, byte strings and sliding windows.

All hashes are sums of products modulo 2**64 with fixed random factors, so every
task of every run names equal content alike, and a whole text takes a few array
operations instead of one call per word.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_BYTE_NAMES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    return _powers(base, max(16, n.bit_length()))[:n]


class Spans:
    """Hashes of arbitrary spans of one sequence of names, from running sums."""

    def __init__(self, names: np.ndarray, base: int = _BASE):
        self.sums = np.zeros(len(names) + 1, np.uint64)
        np.cumsum(names * powers(base, len(names)), out=self.sums[1:])
        self.shift = powers(pow(base, -1, 2**64), len(names) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each [start, end): equal for equal content, wherever it stands."""
        return mix((self.sums[end] - self.sums[start]) * self.shift[start] + (end - start).astype(np.uint64))


def byte_names(text: bytes) -> np.ndarray:
    """A random 64-bit name for each byte."""
    return _BYTE_NAMES[np.frombuffer(text, np.uint8)]


def word_names(words: list[bytes]) -> np.ndarray:
    """A hash of each word's bytes."""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    return Spans(byte_names(b"".join(words)), _WORD_BASE).of(np.concatenate(([0], ends[:-1])) if len(words) else ends, ends)
