"""Byte-level BPE encoding and decoding of whole texts with a given table of ranks.

The distinct pieces of many texts are encoded together: pieces of similar length
are the rows of one padded matrix, and in every round each row merges its
leftmost pair of lowest rank, found by a hashed lookup, and closes the gap.
Rows without a pair left leave the matrix.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.text_pieces import PieceMemory

#: The published split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer pieces are encoded one by one, merging a pair wherever it occurs.
MATRIX_BYTES = 256

_NONE = np.int32(2**31 - 1)


class PairTable:
    """Open-addressed hash table from a pair of token ids to the id of their union."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(len(pairs)).bit_length() + 1)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NONE, np.int32)
        slots = self._slots(pairs)
        while len(pairs):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = pairs[free]
            placed = self.keys[slots] == pairs
            self.values[slots[placed]] = merged[placed]
            pairs, merged, slots = pairs[~placed], merged[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of the unions, which are also their ranks; the highest integer where there is none."""
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        pairs[(left < 0).ravel() | (right < 0).ravel()] = -2
        slots = self._slots(pairs)
        found = self.values[slots]
        open_ = np.flatnonzero((self.keys[slots] != pairs) & (self.keys[slots] != -1))
        found[self.keys[slots] != pairs] = _NONE
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            keys = self.keys[slots[open_]]
            hit = keys == pairs[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (keys != -1)]
        return found.reshape(left.shape)


class ByteBpe:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.pattern = ranks, regex.compile(PATTERN)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        found = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, merged = np.array(found, np.int64).reshape(-1, 3).T
        self.pairs = PairTable(left << 32 | right, merged.astype(np.int32))
        by_id = sorted(ranks.items(), key=lambda item: item[1])
        lengths = np.zeros(by_id[-1][1] + 2, np.int64)
        lengths[[rank + 1 for _, rank in by_id]] = [len(token) for token, _ in by_id]
        self.text, self.offsets = np.frombuffer(b"".join(token for token, _ in by_id), np.uint8), np.cumsum(lengths)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        rows = [[piece.encode() for piece in self.pattern.findall(text)] for text in texts]
        known = {piece: self.ranks.get(piece) for row in rows for piece in row}
        ids = {piece: np.int32(rank).tobytes() for piece, rank in known.items() if rank is not None}
        rest = sorted((piece for piece, rank in known.items() if rank is None), key=len)
        lengths = np.array([len(piece) for piece in rest])
        start = 0
        while start < len(rest):
            if lengths[start] > MATRIX_BYTES:
                ids[rest[start]] = self._encode_long(rest[start])
                start += 1
                continue
            end = min(start + 65536, int(np.searchsorted(lengths, min(MATRIX_BYTES, max(lengths[start] + 2, lengths[start] * 5 // 4)), "right")))
            ids.update(zip(rest[start:end], self._encode_matrix(rest[start:end], lengths[start:end])))
            start = end
        return [b"".join([ids[piece] for piece in row]) for row in rows]

    def _encode_matrix(self, pieces: list[bytes], lengths: np.ndarray) -> list[bytes]:
        tokens = np.full((len(pieces), lengths.max() + 1), -1, np.int32)
        inside = np.arange(tokens.shape[1]) < lengths[:, None]
        tokens[inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs(tokens[:, :-1], tokens[:, 1:])
        rows, done = np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            ready = lowest == _NONE
            for row, ids in zip(rows[ready], tokens[ready]):
                done[row] = ids[ids >= 0].tobytes()
            rows, tokens, ranks, at, lowest = (x[~ready] for x in (rows, tokens, ranks, at, lowest))
            if not len(rows):
                break
            line, keep = np.arange(len(rows)), np.ones(tokens.shape, bool)
            tokens[line, at] = lowest
            keep[line, at + 1] = False
            tokens = tokens[keep].reshape(len(rows), -1)
            keep = np.ones(ranks.shape, bool)
            keep[line, at] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            before = line[at > 0], at[at > 0] - 1
            ranks[before] = self.pairs(tokens[before], tokens[before[0], before[1] + 1])
            after = line[at < ranks.shape[1]], at[at < ranks.shape[1]]
            ranks[after] = self.pairs(tokens[after], tokens[after[0], after[1] + 1])
        return done

    def _encode_long(self, piece: bytes) -> bytes:
        """As in the matrix, but a round merges a pair at all its places unless that could change the order."""
        tokens = self.bytes[np.frombuffer(piece, np.uint8)]
        while len(tokens) > 1:
            ranks = self.pairs(tokens[:-1], tokens[1:])
            if (lowest := ranks.min()) == _NONE:
                break
            at = np.flatnonzero(ranks == lowest)
            first = np.maximum.accumulate(np.where(np.append(True, np.diff(at) > 1), np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]  # of overlapping pairs every other one
            merged = self._merge(tokens, at, lowest)
            new = at - np.arange(len(at))
            beside = [merged[new[new > 0] - 1], merged[new[new + 1 < len(merged)]], np.array([lowest])]
            others = [merged[new[new > 0]], merged[new[new + 1 < len(merged)] + 1], tokens[at[:1]]]
            if self.pairs(np.concatenate(beside), np.concatenate(others)).min() < lowest:
                merged = self._merge(tokens, at[:1], lowest)
            tokens = merged
        return tokens.tobytes()

    @staticmethod
    def _merge(tokens: np.ndarray, at: np.ndarray, merged: int) -> np.ndarray:
        tokens = tokens.copy()
        tokens[at] = merged
        return np.delete(tokens, at + 1)

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        """The number of bytes of each id."""
        return self.offsets[ids + 1] - self.offsets[ids]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, one after the other."""
        starts, sizes = self.offsets[ids], self.sizes(ids)
        ends = np.cumsum(sizes)
        return self.text[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[ByteBpe, PieceMemory]:
    with open(path, "rb") as lines:
        bpe = ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})
    return bpe, PieceMemory(lambda pieces: bpe.encode([piece.decode() for piece in pieces]))


def _code(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, encode = _encoder(path)
        for batch in batches:
            for first, ids, ends in encode(batch.column("text")):
                decoded = np.cumsum(np.concatenate([[0], bpe.sizes(ids)]))[ends].astype(np.int32)
                texts = [None, pa.py_buffer(decoded), pa.py_buffer(bpe.decode(ids))]
                yield pa.record_batch(
                    [
                        batch.column("id").slice(first, len(ends) - 1), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                        pa.Array.from_buffers(pa.binary(), len(ends) - 1, texts),
                    ],
                    ["id", "ids", "decoded"],
                )

    return run


def encode_and_decode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's token ``ids`` and the bytes ``decoded`` from them, with the row's ``id``.

    ``ranks_path`` names a file of base64 tokens and their ranks that every worker
    can open. Texts are encoded whole, without special tokens; a null text counts
    as empty and gives no ids. Every row gives one row, repeated ids too. Other
    columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_code(ranks_path), f"id {kind}, ids array<int>, decoded binary")


def byte_token_digests(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = encode_and_decode(spark.read.parquet(f"{root}/documents.parquet"), path)
    return coded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
