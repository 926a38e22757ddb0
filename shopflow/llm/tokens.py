"""Token ids of whole texts by a byte-level BPE tokenizer file, each distinct piece tokenised once.

A tokenizer of this kind first cuts a text into words, numbers, punctuation and white space.
Places where it always cuts, whatever stands around them, are found for a whole batch of texts
with a few array operations. The pieces between them repeat so often that only new ones go
through the tokenizer; the ids of a text are then put together from those of its pieces.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shopflow.llm.hashing import Spans, byte_names

TOKENIZER = "byte_bpe_50k.json"
#: Pieces that a process remembers, by 64-bit hash, before it starts afresh; each takes about 40 bytes.
KNOWN_PIECES = 600_000
#: Texts are cut up in runs of about so many bytes.
RUN_BYTES = 1_000_000

OTHER, LETTER, DIGIT, MARK, APOSTROPHE, SPACE, LINE = range(7)
_SOLID = (LETTER, DIGIT, MARK, APOSTROPHE)


def _kind(b: int) -> int:
    if b > 126 or b < 33:
        return {32: SPACE, 10: LINE}.get(b, OTHER)
    return LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else APOSTROPHE if b == 39 else MARK


def _cuts(before: int, here: int) -> bool:
    """Does the tokenizer always cut between bytes of these kinds? An apostrophe may belong to
    the letters after it, and a space to any of them."""
    if here == LINE:
        return before in _SOLID
    return before != here and before in _SOLID[:3] and here in _SOLID and (before, here) != (MARK, APOSTROPHE)


_KINDS = bytes(map(_kind, range(256)))
_CUTS = bytes(_cuts(pair >> 3, pair & 7) for pair in range(256))


def _solid(kinds: np.ndarray) -> np.ndarray:
    return kinds - np.uint8(LETTER) < len(_SOLID)


def piece_starts(joined: bytes) -> np.ndarray:
    """Marks the bytes of joined UTF-8 texts that start a piece, the starts of texts not included."""
    kinds = np.zeros(len(joined) + 3, np.uint8)
    kinds[2:-1] = np.frombuffer(joined.translate(_KINDS), np.uint8)
    # Accented Latin letters take two bytes, the first of which is this one.
    data = np.frombuffer(joined, np.uint8)
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kinds[lead + 2] = kinds[lead + 3] = LETTER
    before, here, solid = kinds[1:-2], kinds[2:-1], _solid(kinds)
    starts = np.frombuffer(bytearray((before << 3 | here).tobytes().translate(_CUTS)), bool)
    # One space goes with the word after it; a single line break stands alone.
    starts |= (here == SPACE) & solid[3:]
    starts |= (before == LINE) & solid[2:-1] & solid[:-3]
    return starts


def _hashes(pieces: pa.BinaryArray) -> np.ndarray:
    """A 64-bit hash of each piece. A few at a time, as each byte takes about 100 meanwhile."""
    _, offsets, data = pieces.buffers()
    data, ends, found = memoryview(data), np.frombuffer(offsets, np.int32)[: len(pieces) + 1], [np.zeros(0, np.uint64)]
    for at in range(0, len(pieces), 10_000):
        some = ends[at : at + 10_001]
        found.append(Spans(byte_names(data[some[0] : some[-1]])).of(some[:-1] - some[0], some[1:] - some[0]))
    return np.concatenate(found)


class Encoder:
    """Token ids of texts, equal to the tokenizer's own without added special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: The smallest little-endian integer that holds any id.
        self.id_type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self._forget()

    def _forget(self) -> None:
        """Known pieces by ascending hash, each with its place among the runs of ids between ends."""
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int32)

    def _places(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Where the ids of each of these distinct pieces stand, after learning the new ones."""
        if len(self.hashes) > KNOWN_PIECES:
            self._forget()
        hashes = _hashes(pieces)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(pieces), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            ids, sizes = self._tokenised(pieces.filter(pa.array(new)).cast(pa.string()))
            order = np.argsort(hashes[new])
            places = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(sizes), dtype=np.int32)
            self.hashes = np.insert(self.hashes, at[new][order], hashes[new][order])
            self.places = np.insert(self.places, at[new][order], places[order])
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int32)])
            at = np.searchsorted(self.hashes, hashes)
        return self.places[at]

    def _tokenised(self, pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces' ids, one after another, and how many each has. A few at a time, as each takes about 1 KB meanwhile."""
        ids, sizes = [], []
        for at in range(0, len(pieces), 5000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces[at : at + 5000].to_pylist(), add_special_tokens=False)]
            ids.append(np.array([i for some in found for i in some], np.uint32))
            sizes += map(len, found)
        return np.concatenate(ids), np.array(sizes)

    def _run(self, contents: list[bytes]) -> list[np.ndarray]:
        joined = b"".join(contents)
        if not joined:
            return [np.zeros(0, np.uint32)] * len(contents)
        bounds = np.concatenate(([0], np.cumsum([len(c) for c in contents])))
        marks = np.append(piece_starts(joined), True)
        marks[bounds] = True
        starts = np.flatnonzero(marks).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(joined)])
        distinct = pieces.dictionary_encode()
        place = self._places(distinct.dictionary)[distinct.indices.to_numpy()]
        first = self.ends[place]
        size = self.ends[place + 1] - first
        ends = np.cumsum(size)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - ends + size, size)]
        return np.split(ids, np.concatenate(([0], ends))[np.searchsorted(starts, bounds[1:-1])])

    def __call__(self, contents: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text, as unsigned 32-bit integers."""
        out, run, size = [], [], 0
        for content in contents:
            special = any(s in content for s in self.special)
            if run and (special or size > RUN_BYTES):
                out += self._run(run)
                run, size = [], 0
            if special:
                out.append(np.array(self.tokenizer.encode(content.decode(), add_special_tokens=False).ids, np.uint32))
            else:
                run.append(content)
                size += len(content)
        return out + (self._run(run) if run else [])


@cache
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; later tasks find its pieces known."""
    return Encoder(path)


def tokenizer_path(path: str | None = None) -> str:
    """The tokenizer file: path, or the byte-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
