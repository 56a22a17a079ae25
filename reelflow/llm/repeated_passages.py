"""Removal of passages that occur more than once in a corpus.

A byte goes when it lies in a factor, a string of ``LEAST`` bytes, that also
starts elsewhere. In the order of all factors equal ones are neighbours: the
previous neighbour tells that a factor occurred before (its longest previous
factor reaches ``LEAST`` bytes), the next one that it occurs again.

Sorting the factors at every byte would multiply the corpus by ``LEAST``, so
whole stretches are settled first. The smallest hash of the 100-byte strings in
a factor is its anchor, and the consecutive factors around one anchor form a
stretch. A factor can only recur where its anchor does. Stretches that recur as
they are need no closer look; only the factors of stretches that share an anchor
but differ, at the edges of repeated passages, are sorted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from reelflow.llm.text_arrays import SpanHasher, flat_text, slices
from reelflow.session import stored

LEAST = 200
ANCHOR = 100

_ROW, _COPY, _STARTS, _COUNTS = "__row", "__copy", "__starts", "__counts"
_CUT = StructType([StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept", BinaryType())])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if step < width else values


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in slices(batch.column("text")):
            if len(data) < LEAST:
                continue
            hasher = SpanHasher(data)
            hashes = hasher.windows(ANCHOR)
            anchors = _sliding_min(hashes, LEAST - ANCHOR + 1)
            left = hashes[: len(anchors) - 1] == anchors[:-1]  # the next factor no longer holds this anchor
            long = np.flatnonzero(np.diff(bounds) >= LEAST)
            edges = np.zeros(len(anchors) + 1, np.int8)
            np.add.at(edges, bounds[long], 1)
            np.add.at(edges, bounds[long + 1] - LEAST + 1, -1)
            inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
            cuts = np.flatnonzero(left | (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(anchors))
            starts, ends = starts[inside[starts]], ends[inside[starts]]
            doc = np.searchsorted(bounds, starts, "right") - 1
            at = pa.array(doc + first)
            yield pa.record_batch(
                [pa.array(anchors[starts].view(np.int64)), pa.array(hasher(starts, ends + LEAST - 1).view(np.int64)),
                 batch.column("id").take(at), batch.column("row").take(at),
                 pa.array((starts - bounds[doc]).astype(np.int32)), pa.array((ends - starts).astype(np.int32))],
                ["anchor", "print", "id", "row", "start", "n"],
            )


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row but the first differs from the one before."""
    return np.logical_or.reduce([c[1:] != c[:-1] for c in columns])


def _settle(keep_first: bool):
    """Of sorted stretches: those that go whole, and those whose factors must be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        anchor, text_print = (rows.column(c).to_numpy() for c in ("anchor", "print"))
        new = np.append(True, _changes(anchor, text_print))
        heads = np.flatnonzero(new)
        alone = np.append(_changes(anchor[heads]), False)
        # A run may go on in the next partition, so its head there and here is compared.
        shared = ~(alone & np.append(False, alone[:-1]))
        compare, whole = np.zeros(len(new), bool), ~new
        compare[heads] = shared
        if not keep_first:
            whole |= np.append(~new[1:], False)
        chosen = compare | whole
        out = rows.select(["id", "row", "start", "n"]).append_column("whole", pa.array(whole)).append_column("compare", pa.array(compare))
        yield from out.filter(pa.array(chosen)).combine_chunks().to_batches()

    return run


def _factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each factor of the stretches to compare."""
    for batch in batches:
        starts, counts = (batch.column(c) for c in ("starts", "counts"))
        for i in range(batch.num_rows):
            data, _ = flat_text(batch.column("text").slice(i, 1))
            first, n = (np.asarray(c[i].values) for c in (starts, counts))
            at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield pa.record_batch(
                [pa.array(SpanHasher(data)(at, at + LEAST).view(np.int64)), pa.array(np.full(len(at), batch.column("id")[i].as_py() or 0)),
                 pa.array(np.full(len(at), batch.column("row")[i].as_py())), pa.array(at.astype(np.int32))],
                ["factor", "id", "row", "start"],
            )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted factors: those with an equal neighbour, and both ends of the partition."""
    batches = list(batches)
    if not sum(b.num_rows for b in batches):
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    factor = rows.column("factor").to_numpy()
    same = ~_changes(factor)
    before, after = np.append(False, same), np.append(same, False)
    end = np.zeros(len(factor), bool)
    end[[0, -1]] = True
    out = rows.append_column("before", pa.array(before)).append_column("after", pa.array(after)).append_column("is_end", pa.array(end))
    yield from out.filter(pa.array(before | after | end)).combine_chunks().to_batches()


def _cut(text_col: str, out: str, whole_characters: bool):
    """Each row with its text's bytes outside the removed spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            starts, counts, texts = (batch.column(c) for c in (_STARTS, _COUNTS, text_col))
            for i in range(batch.num_rows):
                data, _ = flat_text(texts.slice(i, 1))
                gone = np.zeros(len(data), bool)
                if starts[i].is_valid:
                    first, n = (np.asarray(c[i].values) for c in (starts, counts))
                    depth = np.zeros(len(data) + 1, np.int64)
                    np.add.at(depth, first, 1)
                    np.add.at(depth, first + n + LEAST - 1, -1)
                    gone = np.cumsum(depth[:-1]) > 0
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()
                kept = data[~gone].tobytes()
                if whole_characters:
                    kept = kept.decode("utf-8", "ignore").encode()
                found.append((len(data), int(gone.sum()), int(spans), kept))
            fields = [pa.array(x, t) for x, t in zip(zip(*found) if found else [[]] * 4, [pa.int64()] * 3 + [pa.binary()])]
            cut = pa.StructArray.from_arrays(fields, ["n_bytes", "n_removed", "n_spans", "kept"])
            yield batch.drop_columns([_ROW, _STARTS, _COUNTS]).append_column(out, cut)

    return run


def _split_copies(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``keyed`` with one row of each that agree in id and text, and the other ones."""
    repeated = stored(keyed.groupBy(_ROW).count().filter("count > 1").select(_ROW), "repeated-rows")
    # Stored, so that the numbers stay what they are.
    copies = stored(keyed.join(repeated, _ROW, "left_semi").withColumn(_COPY, F.monotonically_increasing_id()), "row-copies")
    first = copies.groupBy(_ROW).agg(F.min(_COPY).alias(_COPY))
    kept, later = (copies.join(first, [_ROW, _COPY], how).select(*keyed.columns) for how in ("left_semi", "left_anti"))
    return keyed.join(repeated, _ROW, "left_anti").select(*keyed.columns).unionByName(kept), later


def remove_repeats(
    docs: DataFrame, keep_first: bool = False, whole_characters: bool = False, id_col: str = "doc_id", text_col: str = "text", out: str = "cut"
) -> DataFrame:
    """``docs`` with what is left of each text without passages of ``LEAST`` bytes or more that occur more than once.

    Texts are UTF-8 bytes and matches never cross from one text to the next.
    With ``keep_first`` the first occurrence stays, in the order of id and
    position; otherwise all go. What recurs is judged on the input, not on what
    is left. The new struct column ``out`` has ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept``, the remaining bytes, with
    ``whole_characters`` without the rest of characters cut in two. A null text
    counts as empty; texts below ``LEAST`` bytes stay as they are. Of rows that agree
    in id and text any one counts as the first. Other columns pass through.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed, later = docs.withColumn(_ROW, F.xxhash64(id_col, text_col)), None
    if keep_first:
        keyed, later = _split_copies(keyed)
    first = F.col(id_col).cast("long") if keep_first else F.lit(0).cast("long")  # only the first occurrence depends on the order of ids
    source = keyed.select(first.alias("id"), F.col(text_col).alias("text"), F.col(_ROW).alias("row"))

    order = ["anchor", "print", "id", "row", "start"]
    stretches = stored(source.mapInArrow(_stretches, "anchor long, print long, id long, row long, start int, n int"), "stretches")
    settled = stored(
        stretches.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .mapInArrow(_settle(keep_first), "id long, row long, start int, n int, whole boolean, compare boolean"),
        "settled-stretches",
    )

    listed = lambda spans: spans.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))
    order = ["factor", "id", "row", "start"]
    open_texts = source.join(listed(settled.filter("compare")), "row")
    matched = stored(
        open_texts.mapInArrow(_factors, "factor long, id long, row long, start int")
        .repartitionByRange(n, *order).sortWithinPartitions(*order)
        .mapInArrow(_neighbours, "factor long, id long, row long, start int, before boolean, after boolean, is_end boolean"),
        "matched-factors",
    )
    across = Window.orderBy(*order)
    equal = lambda other: F.coalesce(other("factor").over(across) == F.col("factor"), F.lit(False))
    ends = matched.filter("is_end").withColumn("before", F.col("before") | equal(F.lag)).withColumn("after", F.col("after") | equal(F.lead))
    recurs = F.col("before") if keep_first else F.col("before") | F.col("after")
    single = matched.filter("not is_end").unionByName(ends).filter(recurs).select("row", "start", F.lit(1).alias("n"))

    spans = listed(settled.filter("whole").select("row", "start", "n").unionByName(single)).toDF(_ROW, _STARTS, _COUNTS)
    result = StructType([*docs.schema, StructField(out, _CUT)])
    spanned = keyed.join(spans, _ROW, "left").select(*docs.columns, _ROW, _STARTS, _COUNTS)
    if later is not None:
        n_factors = F.octet_length(text_col) - (LEAST - 1)
        whole = [F.when(n_factors > 0, F.array(x)).alias(c) for x, c in ((F.lit(0), _STARTS), (n_factors, _COUNTS))]
        spanned = spanned.unionByName(later.select(*docs.columns, _ROW, *whole))
    return spanned.mapInArrow(_cut(text_col, out, whole_characters), result)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when every passage of 200 bytes that occurs twice is removed."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
