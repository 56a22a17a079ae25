"""Token ids of a corpus in compressed shards that can be searched without decoding them.

A shard is a wavelet matrix: the bits of its ids in planes from the highest bit
down, each plane's order being that of the plane above with the zeros moved
before the ones. Counting bits in the planes gives any single token, how often a
token occurs in a range, and where it occurs; the planes together take as many
bits per token as the largest id has.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.text_pieces import PieceMemory, ends_in_space
from reelflow.operators.joins import broadcast_if_small
from reelflow.session import scratch_path

#: Tokens from which a shard is closed; it holds whole documents.
SHARD_TOKENS = 1 << 21
#: New pieces that the tokenizer gets as one text.
PIECES_IN_ROW = 256
_BLOCK = 64


class WaveletMatrix:
    """``n`` ids as bit planes; positions count from 0."""

    def __init__(self, n: int, planes: np.ndarray):
        self.n, self.planes = n, planes
        self._sums: np.ndarray | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes = np.zeros((width, -(-len(ids) // 8)), np.uint8)
        for level in range(width):
            ones = (ids & (1 << (width - 1 - level))) != 0
            planes[level] = np.packbits(ones)
            ids = np.concatenate((ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))))
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        return np.array([self.n, len(self.planes)], "<u8").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        n, width = np.frombuffer(data, "<u8", 2)
        return cls(int(n), np.frombuffer(data, np.uint8, offset=16).reshape(int(width), -1))

    def decode(self) -> np.ndarray:
        """All ids in order."""
        width = len(self.planes)
        ids = np.zeros(self.n, np.uint16 if width <= 16 else np.uint32)
        for level in range(width - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n).view(bool)
            at, above = np.flatnonzero(ones), np.empty_like(ids)
            zeros = self.n - len(at)
            above[np.flatnonzero(~ones)] = ids[:zeros]
            above[at] = ids[zeros:] | ids.dtype.type(1 << (width - 1 - level))
            ids = above
        return ids.astype(np.uint32)

    def _ones(self, level: int, end: int) -> int:
        """The ones among the first ``end`` bits of a plane."""
        if self._sums is None:
            padded = np.pad(np.bitwise_count(self.planes), ((0, 0), (0, -self.planes.shape[1] % _BLOCK)))
            blocks = padded.reshape(len(self.planes), -1, _BLOCK).sum(axis=2, dtype=np.int64)
            self._sums = np.pad(np.cumsum(blocks, axis=1), ((0, 0), (1, 0)))
        byte, bits = divmod(end, 8)
        block = byte // _BLOCK
        rest = int(np.bitwise_count(self.planes[level, block * _BLOCK : byte]).sum(dtype=np.int64))
        return int(self._sums[level, block]) + rest + (int(self.planes[level, byte] >> (8 - bits)).bit_count() if bits else 0)

    def access(self, position: int) -> int:
        """The id at ``position``."""
        found = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, position // 8]) >> (7 - position % 8) & 1
            ones = self._ones(level, position)
            position = self.n - self._ones(level, self.n) + ones if bit else position - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences from ``start`` to ``end`` stand below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                zeros = self.n - self._ones(level, self.n)
                start, end = zeros + ones[0], zeros + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` to ``end``."""
        first, last = self._range(token, start, self.n if end is None else end)
        return last - first

    def find(self, token: int, k: int) -> int:
        """The position of occurrence ``k`` of ``token``, from 0; -1 if there are fewer."""
        if not 0 <= k < self.count(token):
            return -1
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, 0, middle + 1) > k else (middle + 1, high)
        return low


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceMemory:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    sizes = np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())])  # a character stands for a byte

    def encode(pieces: list[bytes]) -> list[bytes]:
        """Pieces between white space and other text are encoded in rows, which costs the library far less than one by one."""
        results = [b""] * len(pieces)
        inner = [i for i, piece in enumerate(pieces) if piece[0] in b" \t\n\v\f\r" and not ends_in_space(piece)]
        rows = [inner[i : i + PIECES_IN_ROW] for i in range(0, len(inner), PIECES_IN_ROW)]
        rows += [[i] for i in sorted(set(range(len(pieces))).difference(inner))]
        found = tokenizer.encode_batch_fast([b"".join([pieces[i] for i in row]).decode() for row in rows], add_special_tokens=False)
        for row, encoding in zip(rows, found):
            ids = np.array(encoding.ids, np.int32)
            ends = np.cumsum([len(pieces[i]) for i in row])
            cuts = [0, *(4 * np.searchsorted(np.cumsum(sizes[ids]), ends, "right")).tolist()]
            data = ids.tobytes()
            for i, a, b in zip(row, cuts, cuts[1:]):
                results[i] = data[a:b]
        return results

    return PieceMemory(encode, memory=800_000, slice_bytes=1 << 23)


def _write_shards(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = _encoder(path), TaskContext.get().partitionId() << 32
        docs, rows, size = [], [], 0

        def shard():
            lengths = [len(row) for row in rows]
            matrix = WaveletMatrix.build(np.concatenate(rows).astype(np.uint32)).to_bytes()
            return pa.record_batch(
                [pa.array([number]), pa.array([sum(lengths)]), pa.array([docs], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())), pa.array([matrix], pa.binary())],
                ["shard", "n_tokens", "ids", "lengths", "matrix"],
            )

        for batch in batches:
            names = batch.column("id").to_pylist()
            for first, ids, ends in encode(batch.column("text")):
                ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))  # each text's ids and the end id
                for name, a, b in zip(names[first:], ends[:-1].tolist(), ends[1:].tolist()):
                    docs.append(name)
                    rows.append(ids[a:b])
                    size += b - a
                    if size >= SHARD_TOKENS:
                        yield shard()
                        docs, rows, size, number = [], [], 0, number + 1
        if rows:
            yield shard()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, to new files in ``path`` in the order of id.

    Each row of the files is a shard: its number, ``n_tokens``, the documents' ``ids``
    and ``lengths`` in order, and the wavelet ``matrix`` of their tokens. A null text
    counts as empty and leaves only ``end_id``. Rows without an id come first and
    rows that repeat one follow each other, ordered by a hash of the text. Other
    columns are not read.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = source.repartitionByRange(n, "id").sortWithinPartitions("id", F.xxhash64("text"))
    shards = ordered.mapInArrow(_write_shards(tokenizer_path, end_id), "shard long, n_tokens long, ids array<long>, lengths array<long>, matrix binary")
    shards.write.parquet(path)


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            tokens = WaveletMatrix.from_bytes(batch.column("matrix")[i].as_py()).decode()
            ends = np.cumsum([0, *batch.column("lengths")[i].as_py()])
            sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(ends[:-1], ends[1:])]
            starts = ends[:-1] + batch.column("before")[i].as_py()
            yield pa.record_batch(
                [batch.column("ids")[i].values, pa.array(starts), pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                ["id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_spans(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files in ``path``: ``id``, ``start`` in the whole corpus, ``n_tokens`` and a checksum."""
    shards = spark.read.parquet(path)
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return shards.join(broadcast_if_small(offsets), "shard").select("before", "ids", "lengths", "matrix").mapInArrow(
        _read_shards, "id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_spans(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the tokens of all documents as searchable shards and report each document's span from the files."""
    tokenizer = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer, end_id=2)
    return read_token_spans(spark, path).withColumnRenamed("id", "doc_id")
