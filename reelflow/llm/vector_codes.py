"""Vectors compressed to one small code per part, with exact integer codebooks.

Vectors are cut into equal parts, and each part is replaced by the index of the
nearest entry of its position's codebook. The codebooks are learned over all
vectors by Lloyd's rounds. From the second round on, only entries that moved are
active: a part whose own entry stayed where it was compares its stored distance
with those to the moved entries; the other parts are compared with all entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.session import stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256.0
#: Rows compared with a codebook at once.
ROWS = 4096

_STATE = "id long, label string, vector array<long>, codes array<int>, distances array<long>"


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row the position of the nearest entry, ties to the first, and the squared distance."""
    peak = float(max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * peak * peak * rows.shape[1] < 2**52 else np.int64  # doubles are exact up to there, and faster
    rows, entries = rows.astype(kind), entries.astype(kind)
    at, distance = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    for i in range(0, len(rows), ROWS):
        part = rows[i : i + ROWS]
        apart = (part**2).sum(axis=1)[:, None] - 2 * (part @ entries.T) + (entries**2).sum(axis=1)
        at[i : i + ROWS] = apart.argmin(axis=1)
        distance[i : i + ROWS] = apart.min(axis=1)
    return at, distance


def reassign(rows: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`nearest` gives for ``entries``, from the result before the entries marked in ``moved`` moved."""
    codes, distances, lost = codes.copy(), distances.copy(), moved[codes]
    codes[lost], distances[lost] = nearest(rows[lost], entries)
    active, stay = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(stay):
        at, distance = nearest(rows[stay], entries[active])
        at = active[at]
        better = (distance < distances[stay]) | ((distance == distances[stay]) & (at < codes[stay]))
        codes[stay[better]], distances[stay[better]] = at[better], distance[better]
    return codes, distances


def _table(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel(), kind))


def _assign(books: np.ndarray, before: np.ndarray | None):
    """Assign parts to the entries of ``books`` (part, entry, component), given the codebooks of the round before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = books.shape
        for batch in batches:
            vectors = _table(batch.column("vector"), parts * width)
            if before is None:
                found = [nearest(vectors[:, p * width : (p + 1) * width], books[p]) for p in range(parts)]
            else:
                codes, distances = (_table(batch.column(c), parts).astype(np.int64) for c in ("codes", "distances"))
                found = [
                    reassign(vectors[:, p * width : (p + 1) * width], codes[:, p], distances[:, p], books[p], (books[p] != before[p]).any(axis=1))
                    for p in range(parts)
                ]
            codes, distances = (np.column_stack([f[i] for f in found]) for i in (0, 1))
            own = [batch.column(c) for c in ("id", "label", "vector")]
            yield pa.record_batch([*own, _lists(codes, pa.int32()), _lists(distances, pa.int64())], ["id", "label", "vector", "codes", "distances"])

    return run


def _sums(shape: tuple[int, int, int]):
    """Per part and entry, the number of parts assigned to it and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = shape
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            vectors = _table(batch.column("vector"), parts * width).reshape(-1, width)
            places = (_table(batch.column("codes"), parts) + np.arange(parts) * entries).ravel()
            np.add.at(total, places, np.column_stack([np.ones(len(vectors), np.int64), vectors]))
        used = np.flatnonzero(total[:, 0])
        yield pa.record_batch([pa.array(np.repeat(used, width + 1)), pa.array(np.tile(np.arange(width + 1), len(used))), pa.array(total[used].ravel())], ["entry", "place", "total"])

    return run


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = books.shape
    found = state.select("vector", "codes").mapInArrow(_sums(books.shape), "entry long, place long, total long").groupBy("entry", "place").agg(F.sum("total"))
    totals = np.zeros((parts * entries, width + 1), np.int64)
    for entry, place, total in found.collect():  # one row per component of the codebooks
        totals[entry, place] = total
    means = totals[:, 1:] // np.maximum(totals[:, :1], 1)
    return np.where(totals[:, :1] > 0, means, books.reshape(-1, width)).reshape(books.shape)


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: float = SCALE,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as whole numbers (part, entry, component).

    The first result has ``id``, ``label`` (as text), ``codes`` (one entry number
    for each of the equal ``parts``) and ``distances`` (squared, between part and
    entry). Each component x counts as floor(``scale`` * x). The codebooks start as
    the parts of the ``entries`` vectors of smallest id; with fewer vectors they are
    smaller. Vectors that are null or hold null, NaN or infinite components are left
    out, and so are those without an id, of another length than the vector of
    smallest id, of a length that ``parts`` does not divide, or with components so
    large that distances may exceed 64 bits. Rows that repeat an id all get codes.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.sqrt(F.lit(2.0**61) / F.size("vector")) / scale))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & (F.size("vector") % parts == 0) & usable)
    whole = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    first = [r.vector for r in whole.orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return vectors.sparkSession.createDataFrame([], _STATE).drop("vector"), np.zeros((parts, 0, 0), np.int64)
    size = len(first[0])
    whole = whole.filter(F.size("vector") == size)
    if any(len(v) != size for v in first):
        first = [r.vector for r in whole.orderBy("id", "vector").limit(entries).collect()]
    books, before = np.ascontiguousarray(np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)), None
    state = whole
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assign(books, before), _STATE), "vector-codes")
        books, before = _moved_books(state, books), books
    return state.mapInArrow(_assign(books, before), _STATE).drop("vector"), books


def rebuild_vectors(codes: np.ndarray, books: np.ndarray, scale: float = SCALE) -> np.ndarray:
    """The vectors that ``codes`` (row, part) stand for."""
    return books[np.arange(len(books)), codes].reshape(len(codes), -1) / scale


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as 16 entry numbers, with its error and that of all embeddings of its label."""
    coded, books = compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    rows = stored(coded.select(F.col("id").alias("vec_id"), "label", code.alias("code"), error.alias("error")), "vector-errors")
    labels = rows.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
