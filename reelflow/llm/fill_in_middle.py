"""Texts rearranged for fill-in-the-middle training, and back.

A text is cut in prefix, middle and suffix. Each part gets a sentinel in front,
and the parts change places within one buffer: two neighbouring blocks are
exchanged by reversing each of them and then both together. The same exchange
with the lengths swapped restores the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelflow.llm.text_arrays import word_spans

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
SENTINELS = (PREFIX, MIDDLE, SUFFIX)
#: Documents in a hundred that are rearranged, and those of them, in a hundred, that put the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80

_FIM = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,text:string>"


def exchange(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Swap the blocks ``start:cut`` and ``cut:end`` of ``buffer`` in place, by three reversals."""
    bytes_ = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, cut), (cut, end), (start, end)):
        half = (b - a) // 2
        left, right = bytes_[a : a + half], bytes_[b - half : b][::-1]
        left ^= right
        right ^= left
        left ^= right


def unit_ends(text: bytes) -> np.ndarray:
    """Where the words of ``text`` end, and white space after the last one; 0 comes first."""
    data = np.frombuffer(text, np.uint8)
    ends = word_spans(data, np.array([0, len(data)]))[1] if len(data) else np.zeros(0, np.int64)
    rest = [len(data)] if len(data) and (not len(ends) or ends[-1] < len(data)) else []
    return np.concatenate([[0], ends, rest]).astype(np.int64)


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text``, cut at bytes ``first`` and ``second``, in the order of ``form`` ("psm" or "spm")."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(text: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` turned into ``text``; one of form "plain" stays as it is."""
    if form == "plain":
        return text
    buffer = bytearray(text)
    suffix, other = buffer.find(SUFFIX), buffer.find(MIDDLE if form == "psm" else PREFIX)
    exchange(buffer, suffix, other, len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.rfind(sentinel)
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def _characters(text: bytes) -> int:
    return int(((np.frombuffer(text, np.uint8) & 0xC0) != 0x80).sum())


def _transform(text: bytes, draws: list[int]) -> tuple:
    ends = unit_ends(text)
    n = len(ends) - 1
    if not text or any(s in text for s in SENTINELS) or draws[2] % 100 >= REARRANGED:
        return n, "plain", None, None, text.decode()
    first, second = (int(ends[c]) for c in sorted(h % (n + 1) for h in draws[:2]))
    form = "spm" if draws[3] % 100 < SUFFIX_FIRST else "psm"
    return n, form, _characters(text[:first]), _characters(text[first:second]), rearrange(text, first, second, form).decode()


def fill_in_middle(docs: DataFrame, seed: int, id_col: str = "doc_id", text_col: str = "text", out: str = "fim") -> DataFrame:
    """``docs`` with the struct column ``out``: ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the new ``text``.

    A unit is a word with the white space before it, or white space at the end of
    the text. ``seed`` and the id decide the form and the two cuts between units,
    so reruns agree and rows that repeat an id draw alike; rows without an id draw
    as one id of their own. ``form`` is "plain" (unchanged), "psm" (prefix, suffix,
    middle) or "spm" (suffix, prefix, middle), each part behind its sentinel. Texts
    that are null, empty or hold a sentinel stay plain; null becomes empty. The
    lengths in code points are null for plain texts. All other columns pass through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column(text_col).cast(pa.binary()), batch.column(id_col)
            rows = [_transform(text.as_py() or b"", _draws(seed, i.as_py())) for text, i in zip(texts, ids)]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            fields = [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, kinds)]
            yield batch.append_column(out, pa.StructArray.from_arrays(fields, ["n", "form", "prefix_chars", "middle_chars", "text"]))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(out, StructType.fromDDL(f"x {_FIM}")["x"].dataType)]))


def restore_texts(docs: DataFrame, fim_col: str = "fim", out: str = "restored") -> DataFrame:
    """``docs`` with the string column ``out``, the texts as they were before :func:`fill_in_middle`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, forms = (batch.column(fim_col).field(f) for f in ("text", "form"))
            yield batch.append_column(out, pa.array([restore(t.as_py().encode(), f.as_py()).decode() for t, f in zip(texts, forms)], pa.string()))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(out, StructType.fromDDL("x string")["x"].dataType)]))


def document_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """All documents rearranged with seed 42, by digests of the new and of the restored text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    changed = fill_in_middle(docs, seed=42).select("doc_id", "fim")
    return restore_texts(changed).select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2("fim.text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
