"""Token ids of many texts at once, from the ids of their distinct pieces.

The split patterns of the byte-level and word vocabularies never match across
the border between other text and the white space after it, so a text's tokens
are those of its pieces cut there. Corpora repeat most of their words, which
makes it far cheaper to encode each distinct piece once. Cutting, finding the
distinct pieces and gathering their ids work on whole arrays, without Python code
for each word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from reelflow.llm.text_arrays import slices

#: Unicode white space. The separators U+001C to U+001F don't belong to it, other than in Python's ``\\s``.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITE_SPACE = re.compile(f"[{_SPACE}]")
#: The same beyond ASCII, in UTF-8.
_WIDE_SPACE = re.compile(b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_ASCII_SPACE = np.zeros(256, bool)
_ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes of text handled at once; one longer text is handled alone.
SLICE_BYTES = 1 << 20
#: Pieces remembered by one Python worker; beyond that the half learned last, which is mostly rare, is forgotten.
MEMORY = 200_000
#: Longer pieces are encoded each time, so that the memory stays bounded.
LONG_PIECE = 64


def ends_in_space(piece: bytes) -> bool:
    return piece[-1] in b" \t\n\v\f\r" or piece[-1] > 127 and bool(_WIDE_SPACE.search(piece, len(piece) - 3))


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of several texts start: at each text and at ASCII white space after anything but white space."""
    space = _ASCII_SPACE[data]
    after_space = np.zeros(len(data), bool)
    after_space[1:] = space[:-1]
    ends = [m.end() for m in _WIDE_SPACE.finditer(data)] if len(data) and data.max() >= 0xC2 else []
    ends = np.array(ends, np.int64)
    after_space[ends[ends < len(data)]] = True
    starts = space & ~after_space
    starts[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(starts)


class PieceMemory:
    """Encodes texts piece by piece; ``encode`` turns a list of distinct pieces in UTF-8 into their ids, as 32-bit integers in bytes."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], memory: int = MEMORY, slice_bytes: int = SLICE_BYTES):
        self.encode, self.memory, self.slice_bytes, self.known = encode, memory, slice_bytes, {}

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Consecutive rows of ``texts`` at a time: the first row, the ids of all these rows and the n + 1 offsets of each row's ids."""
        for first, data, bounds in slices(texts, self.slice_bytes):
            starts = piece_starts(data, bounds)
            ends = np.append(starts, len(data)).astype(np.int32)
            pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
            results = pa.array(self._results(pieces.dictionary.to_pylist()), pa.large_binary()).take(pieces.indices)
            _, upto, ids = results.buffers()
            upto = np.frombuffer(upto, np.int64, len(starts) + 1) // 4
            ids = np.frombuffer(ids, np.int32, upto[-1]) if len(starts) else np.zeros(0, np.int32)
            yield first, ids, upto[np.searchsorted(starts, bounds)]
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    def _results(self, pieces: list[bytes]) -> list[bytes]:
        known = self.known
        results = list(map(known.get, pieces))
        missing = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(missing, self.encode([pieces[i] for i in missing])):
            results[i] = result
            if len(pieces[i]) <= LONG_PIECE:
                known[pieces[i]] = result
        if len(known) > self.memory:
            for piece in list(islice(reversed(known), self.memory // 2)):
                del known[piece]
        return results
