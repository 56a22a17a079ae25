"""Exact token counts of whole documents with a vocabulary of the tokenizers library.

Huge documents are encoded in overlapping chunks with offsets. Two chunks are
spliced at a token border that both share and that follows white space: the
split pattern matches no white space, so what comes before such a border cannot
change the tokens after it. Where an overlap holds no such border it is widened.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.text_pieces import WHITE_SPACE, PieceMemory

#: Characters from which a document is encoded in chunks, and of each chunk.
CHUNK = 1 << 15
OVERLAP = 256


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, encoding about ``chunk`` characters at a time."""
    total = start = 0
    end = chunk
    borders = _borders(tokenizer, text, start, end)
    while end < len(text):
        wide, next_end, splice = overlap, end + max(chunk, end - start), None
        while splice is None:
            next_start = max(start, end - wide)
            following = _borders(tokenizer, text, next_start, next_end)
            shared = set(following).intersection(borders)
            after_space = (at for at in borders if at > next_start and at in shared and WHITE_SPACE.match(text, at - 1))
            splice = start if next_start == start else next(after_space, None)
            wide *= 2
        total += sum(at < splice for at in borders)
        start, end, borders = splice, next_end, [at for at in following if at >= splice]
    return total + len(borders)


def _borders(tokenizer, text: str, start: int, end: int) -> list[int]:
    """Where each token of a chunk starts in the text."""
    found = tokenizer.encode(text[start:end], add_special_tokens=False)
    return [start + offset for offset, _ in found.offsets]


@lru_cache(maxsize=2)
def _counter(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(pieces: list[bytes]) -> list[bytes]:
        found = tokenizer.encode_batch_fast([piece.decode() for piece in pieces], add_special_tokens=False)
        return [array("i", e.ids).tobytes() for e in found]

    return tokenizer, PieceMemory(encode)


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, count = _counter(path)
        for batch in batches:
            texts = batch.column("text")
            long = np.flatnonzero(pc.fill_null(pc.greater(pc.utf8_length(texts), CHUNK), False))
            others = pc.if_else(pc.greater(pc.utf8_length(texts), CHUNK), None, texts)
            counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(ends) for _, _, ends in count(others))])
            counts[long] = [count_in_chunks(tokenizer, texts[i].as_py()) for i in long.tolist()]
            yield pa.record_batch([batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``id``, ``n_bytes`` in UTF-8 and ``n_tokens``, as the tokenizers library counts the whole text.

    ``tokenizer_path`` names a tokenizer file that every worker can open, one whose
    split pattern drops white space. No begin or end tokens are added; strings of
    special tokens within a text count as the library handles them by default. A
    null text counts as empty, with 0 tokens. Every row gives one row, repeated ids
    too. Other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_count(tokenizer_path), f"id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, tokenizer_path: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(spark.read.parquet(f"{root}/documents.parquet"), path)
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
