"""Static range asymmetric numeral coding of blocks of token ids.

One frequency table serves all blocks. Within a block, LANES coder states take turns,
so a block is coded and decoded a row of LANES ids at a time with array operations.
A block holds everything else it needs and can be decoded alone.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 2048
#: Frequencies add up to 2**SCALE_BITS, which also bounds the number of different ids.
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies for counts: at least 1 for each id that occurs, 2**SCALE_BITS in all."""
    whole, used = 1 << SCALE_BITS, counts > 0
    if used.sum() > whole:
        raise ValueError(f"more than {whole} different ids")
    out = np.where(used, 1 + counts.astype(float) / max(1, counts.sum()) * (whole - used.sum()), 0).astype(np.uint64)
    if used.any():
        out[np.argmax(out)] += np.uint64(whole - int(out.sum()))
    return out


class Table:
    """Frequencies with what coding looks up in them."""

    def __init__(self, frequency: np.ndarray):
        self.frequency = frequency.astype(np.uint64)
        self.below = np.concatenate(([0], np.cumsum(self.frequency)[:-1])).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64))


def encode(ids: np.ndarray, table: Table) -> bytes:
    """Code ids: their number, checksum and final states, then the words that the states shed."""
    n = len(ids)
    rows = np.zeros(-(-n // LANES) * LANES, np.uint32)
    rows[:n], rows[n:] = ids, ids[0] if n else 0
    rows = rows.reshape(-1, LANES)
    state, shed = np.full(LANES, _LOW), []
    for row in rows[::-1]:
        frequency = table.frequency[row]
        full = state >= frequency << np.uint64(63 - SCALE_BITS)
        shed.append(state[full].astype(np.uint32))
        state = np.where(full, state >> _WORD, state)
        turns, rest = np.divmod(state, frequency)
        state = (turns << _SCALE) + rest + table.below[row]
    head = np.array([n, zlib.crc32(ids.astype("<u4").tobytes())], "<u4")
    return b"".join([head.tobytes(), state.astype("<u8").tobytes(), *(w.astype("<u4").tobytes() for w in shed[::-1])])


def decode(block: bytes, table: Table) -> np.ndarray:
    """The ids of one block; an error if they don't match its checksum."""
    n, checksum = np.frombuffer(block, "<u4", 2).tolist()
    state = np.frombuffer(block, "<u8", LANES, 8).astype(np.uint64)
    words = np.frombuffer(block, "<u4", offset=8 + 8 * LANES).astype(np.uint64)
    rows, at, mask = np.empty((-(-n // LANES), LANES), np.uint32), 0, np.uint64((1 << SCALE_BITS) - 1)
    for row in rows:
        slot = state & mask
        row[:] = table.symbol[slot]
        state = table.frequency[row] * (state >> _SCALE) + slot - table.below[row]
        empty = np.flatnonzero(state < _LOW)
        state[empty] = (state[empty] << _WORD) | words[at : at + len(empty)]
        at += len(empty)
    ids = rows.ravel()[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of token ids doesn't match its checksum")
    return ids
