"""A bounded sample of labelled documents, and a fit on it in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, columns: list[str], n: int, usable: Column | None = None) -> DataFrame:
    """The texts and labels of up to ``n`` documents, chosen by a hash of their id.

    Labels that contradict each other for one id, or are null, are left out. The
    sample has at most ``n`` short rows and is broadcast, so no text is shuffled.
    """
    known = labels.groupBy("doc_id").agg(*[F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in columns])
    known = known.dropna().filter(usable if usable is not None else F.lit(True))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.dropDuplicates(["doc_id"])


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Table], pa.Table], schema: str) -> list:
    """The few rows that ``fit`` makes of the whole bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            yield from fit(pa.Table.from_batches(batches).combine_chunks().sort_by("doc_id")).to_batches()

    return sample.repartition(1).mapInArrow(run, schema).collect()
