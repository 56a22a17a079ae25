"""Removal of lines that many documents share, kept up to date as documents come and go.

The index is a series of committed versions in one folder. Each added or removed
batch of documents appends to two exact tables: ``counts``, how many documents of
the batch hold each line, and ``repeated``, which lines have become repeated or
have ceased to be. Beside them lie ``filters``, the repeated lines as cuckoo
filters, one per shard of the lines' hashes. A filter can forget a line again,
which a Bloom filter cannot, so taking a batch out restores the state before it.

To clean documents, their lines go to the shards and ask the filters; only the few
that may be repeated are looked up in the exact table, which decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelflow.session import scratch_path, stored
from reelflow.sources.versions import committed_versions, read_log, read_newest, write_version

LEAST_DOCS = 10
#: Lines beyond one in so many of all lines are looked up by broadcast; there are at most so many of them.
COMMON = 10_000
#: Lines that a shard is asked for, at most on average, and the least number of shards.
SHARD_LINES, LEAST_SHARDS = 1 << 17, 1 << 10

_BLANK = b" \t\n\x0b\x0c\r"
_KEY = ["high", "low"]
_CUT = "struct<n_lines:bigint,n_dropped:bigint,kept:string>"


class CuckooFilter:
    """A set of 64-bit hashes, kept as 16-bit marks in buckets of four.

    It finds every hash that it holds, and takes about one in 8,000 others for
    held ones. If it cannot place another mark it becomes empty bytes, which
    stand for a filter that finds every hash.
    """

    MOVES = 500

    def __init__(self, data: bytes):
        self.marks = np.frombuffer(data, np.uint16).reshape(-1, 4).copy()

    @staticmethod
    def _jump(mark):
        """How far apart a mark's two buckets lie, as bits to flip."""
        return mark * 0x9E3779B1 >> 7

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = hashes.astype(np.int64).view(np.uint64)
        marks, last = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.int64), len(self.marks) - 1
        first = (hashes & np.uint64(last)).astype(np.int64)
        return marks, first, first ^ (self._jump(marks) & last)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.marks):
            return np.ones(len(hashes), bool)
        marks, first, second = self._places(hashes)
        return ((self.marks[first] == marks[:, None]) | (self.marks[second] == marks[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes that are not held yet."""
        if not len(self.marks):
            return
        marks, first, _ = self._places(hashes)
        for mark, bucket in zip(marks.tolist(), first.tolist()):
            for move in range(self.MOVES):
                row = self.marks[bucket]
                free = np.flatnonzero(row == 0)
                slot = free[0] if len(free) else (mark + move) % 4
                mark, row[slot] = int(row[slot]), mark
                if not mark:
                    break
                bucket ^= self._jump(mark) & (len(self.marks) - 1)
            else:
                self.marks = self.marks[:0]
                return

    def discard(self, hashes: np.ndarray) -> None:
        """Take out hashes that are held."""
        if not len(self.marks):
            return
        for mark, *buckets in zip(*(a.tolist() for a in self._places(hashes))):
            bucket = next(b for b in buckets if mark in self.marks[b])
            self.marks[bucket][np.flatnonzero(self.marks[bucket] == mark)[0]] = 0

    def to_bytes(self) -> bytes:
        return self.marks.tobytes()


def _keyed_lines(texts: list[bytes | None]) -> tuple[list[int], list[int], np.ndarray]:
    """Row, position in the text and 128-bit key of every line that is not blank.

    The key is a digest of the line without white space at its ends, A-Z in lower case.
    """
    rows, positions, keys = [], [], []
    for row, text in enumerate(texts):
        for position, line in enumerate((text or b"").split(b"\n")):
            line = line.strip(_BLANK).lower()
            if line:
                rows.append(row)
                positions.append(position)
                keys.append(blake2b(line, digest_size=16).digest())
    return rows, positions, np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)


def _distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each text once."""
    for batch in batches:
        rows, _, keys = _keyed_lines(batch.column("text").cast(pa.binary()).to_pylist())
        keys = np.unique(np.column_stack([np.array(rows, np.int64), keys]), axis=0)
        yield pa.record_batch([pa.array(keys[:, 1]), pa.array(keys[:, 2])], _KEY)


def _all_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, positions, keys = _keyed_lines(batch.column("text").cast(pa.binary()).to_pylist())
        own = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "print")]
        yield pa.record_batch([*own, pa.array(positions, pa.int32()), pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["id", "print", "position", *_KEY])


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, CuckooFilter, pa.RecordBatch]]:
    """Consecutive rows of one shard with its filter, which comes as the shard's first row."""
    held = None
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b and batch.column("filter")[a].is_valid:
                held = CuckooFilter(batch.column("filter")[a].as_py())
                a += 1
            if a < b or held is not None:
                yield int(shards[b - 1]), held, batch.slice(a, b - a)


def _change_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    changed = lambda: pa.record_batch([pa.array([shard], pa.int32()), pa.array([held.to_bytes()], pa.binary())], ["shard", "filter"])
    shard = held = None
    for number, current, rows in _by_shard(batches):
        if held is not None and number != shard:
            yield changed()
        shard, held = number, current
        hashes, change = rows.column("high").to_numpy(), rows.column("change").to_numpy()
        held.discard(hashes[change < 0])
        held.add(hashes[change > 0])
    if held is not None:
        yield changed()


def _ask_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, held, rows in _by_shard(batches):
        found = rows.filter(pa.array(held.holds(rows.column("high").to_numpy())))
        yield found.select(["id", "print", "position", *_KEY])


def _with_filters(filters: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (with ``low``) dealt out by shard, each shard led by its filter."""
    shards = filters.select(F.max("shard") + 1).first()[0]
    sharded = rows.withColumn("shard", F.pmod("low", F.lit(shards)).cast("int"))
    together = filters.select("shard", "filter").unionByName(sharded, allowMissingColumns=True)
    return together.repartition("shard").sortWithinPartitions("shard", F.col("filter").isNull())


def _power_of_two(least: float) -> int:
    return 1 << max(0, int(np.ceil(np.log2(max(1.0, least)))))


def _repeated(spark: SparkSession, versions: list[str]) -> DataFrame:
    """Keys of the lines that are repeated now."""
    return read_log(spark, versions, "repeated").groupBy(*_KEY).agg(F.sum("change").alias("change")).filter("change > 0").select(*_KEY)


def _count_documents(docs: DataFrame, index: str, sign: int, least_docs: int, text_col: str) -> None:
    spark, versions = docs.sparkSession, committed_versions(docs.sparkSession, index)
    keys = docs.select(F.col(text_col).alias("text")).mapInArrow(_distinct_keys, "high long, low long")
    counts = stored(keys.groupBy(*_KEY).agg((sign * F.count(F.lit(1))).alias("n")), "line-counts")
    totals = counts.withColumn("before", F.lit(0).cast("long"))
    if versions:
        earlier = read_log(spark, versions, "counts").join(counts.select(*_KEY), _KEY, "left_semi").groupBy(*_KEY).agg(F.sum("n").alias("before"))
        totals = counts.join(earlier, _KEY, "left").withColumn("before", F.coalesce("before", F.lit(0)))
    change = (F.col("before") + F.col("n") >= least_docs).cast("int") - (F.col("before") >= least_docs).cast("int")
    changes = stored(totals.select(*_KEY, change.alias("change")).filter("change != 0"), "line-changes")

    old = read_newest(spark, versions, "filters")
    n_shards, n_bytes = old.agg(F.count(F.lit(1)), F.max(F.octet_length("filter"))).first() if old else (0, 0)
    whole = changes if old is None else read_log(spark, versions, "repeated").select(*_KEY, "change").unionByName(changes)
    lines, repeated = counts.agg(F.sum(F.abs("n"))).first()[0] or 0, whole.agg(F.sum("change")).first()[0] or 0
    shards = max(n_shards, LEAST_SHARDS, _power_of_two(lines / SHARD_LINES))
    size = 8 * _power_of_two((2 * repeated / shards + 64) / 4)  # at most about half full
    if shards > n_shards or size > n_bytes:
        old = spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(bytes(size)).alias("filter"))
        changes_of_filters = whole.groupBy(*_KEY).agg(F.sum("change").alias("change")).filter("change > 0")
    else:
        changes_of_filters = changes
    filters = _with_filters(old, changes_of_filters.select(*_KEY, F.col("change").cast("int")))
    write_version(spark, index, {"counts": counts, "repeated": changes, "filters": filters.mapInArrow(_change_filters, "shard int, filter binary")})


def add_documents(docs: DataFrame, index: str, least_docs: int = LEAST_DOCS, text_col: str = "text") -> None:
    """Count the lines of ``docs`` in the index in folder ``index``, which need not exist yet.

    A line is repeated once ``least_docs`` documents hold it; use one limit for an
    index throughout. Lines count as equal regardless of white space at their ends
    and of the case of A-Z. Blank lines never count. Each row is a document of its
    own, also where ids repeat; a null text has no lines.
    """
    _count_documents(docs, index, 1, least_docs, text_col)


def remove_documents(docs: DataFrame, index: str, least_docs: int = LEAST_DOCS, text_col: str = "text") -> None:
    """Take documents that were added before, with the texts they had then, out of the index again."""
    _count_documents(docs, index, -1, least_docs, text_col)


def _cut(text_col: str, out: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, gone in zip(batch.column(text_col).cast(pa.binary()).to_pylist(), batch.column("__gone").to_pylist()):
                lines, gone = (text or b"").split(b"\n"), set(gone or ())
                kept = b"\n".join(line for n, line in enumerate(lines) if n not in gone) if gone else text or b""
                found.append((len(lines), len(gone), kept.decode()))
            fields = [pa.array(x, t) for x, t in zip(zip(*found) if found else [[]] * 3, [pa.int64(), pa.int64(), pa.string()])]
            yield batch.drop_columns(["__print", "__gone"]).append_column(out, pa.StructArray.from_arrays(fields, ["n_lines", "n_dropped", "kept"]))

    return run


def drop_repeated_lines(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text", out: str = "cut") -> DataFrame:
    """``docs`` with the struct column ``out``: ``n_lines``, ``n_dropped`` and ``kept``, the text without repeated lines.

    What is repeated is what the index says; the documents need not be part of it.
    Texts are split at \\n, so a null or empty text is one empty line, and the lines
    that stay are joined by it as they were. A text that loses all its lines becomes
    empty. All other columns pass through.
    """
    spark, versions = docs.sparkSession, committed_versions(docs.sparkSession, index)
    keyed = docs.withColumn("__print", F.xxhash64(text_col))
    source = keyed.select(F.col(id_col).cast("string").alias("id"), F.col("__print").alias("print"), F.col(text_col).alias("text"))
    line = "id string, print long, position int, high long, low long"
    lines = stored(source.mapInArrow(_all_lines, line), "lines")
    repeated = stored(_repeated(spark, versions), "repeated-lines")
    common = stored(lines.groupBy(*_KEY).count().filter(F.col("count") > lines.count() // COMMON), "common-lines")
    others = lines.join(F.broadcast(common.select(*_KEY)), _KEY, "left_anti").select(*lines.columns)
    maybe = _with_filters(read_newest(spark, versions, "filters"), others).mapInArrow(_ask_filters, line)
    gone = maybe.join(repeated, _KEY, "left_semi").unionByName(
        lines.join(F.broadcast(common.join(repeated, _KEY, "left_semi").select(*_KEY)), _KEY, "left_semi")
    )
    gone = gone.groupBy("id", "print").agg(F.collect_set("position").alias("__gone"))
    same = keyed[id_col].cast("string").eqNullSafe(gone["id"]) & (keyed["__print"] == gone["print"])
    result = StructType([*docs.schema, StructField(out, StructType.fromDDL(f"x {_CUT}")["x"].dataType)])
    return keyed.join(gone, same, "left").select(*(keyed[c] for c in keyed.columns), "__gone").mapInArrow(_cut(text_col, out), result)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps when lines found in ten documents or more are dropped everywhere."""
    docs, index = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), scratch_path(spark, "line-index")
    add_documents(docs, index)
    return drop_repeated_lines(docs, index).select("doc_id", "cut.n_lines", "cut.n_dropped", F.sha2("cut.kept", 256).alias("kept_sha256"))
