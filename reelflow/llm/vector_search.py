"""Exact k most similar vectors by integer inner product, by branch and bound.

Queries and candidates are compared in blocks of bounded size. In a block the
candidates lie by dimension. For each query the products are summed over a few
dimensions at a time; what the other dimensions can still add is bounded by the
lengths of the two remainders (Cauchy-Schwarz), and candidates that can no
longer be among the best k are dropped before the next dimensions are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.match_groups import by_unit, whole_units
from reelflow.session import stored

CANDIDATES, QUERIES = 8192, 2048
DIMENSIONS = 16


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per query, the positions and scores of its best ``k`` candidates, ties to the smaller id."""
    dims = queries.shape[1]
    peak = float(max(np.abs(queries).max(initial=0), np.abs(candidates).max(initial=0)))
    kind = np.float64 if peak * peak * dims < 2**52 else np.int64  # doubles are exact up to there, and faster
    by_dimension, queries = np.ascontiguousarray(candidates.T, dtype=kind), queries.astype(kind)
    starts = range(0, dims, DIMENSIONS)
    rest = lambda rows: [np.sqrt((rows[:, i + DIMENSIONS :].astype(np.float64) ** 2).sum(axis=1)) for i in starts]
    open_candidates, open_queries = rest(candidates), rest(queries)
    for q, (query, own) in enumerate(zip(queries, query_ids)):
        alive = np.flatnonzero(ids != own)
        scores = np.zeros(len(alive), kind)
        for block, i in enumerate(starts):
            columns = by_dimension[i : i + DIMENSIONS]
            scores = scores + query[i : i + DIMENSIONS] @ (columns if len(alive) == len(ids) else columns[:, alive])
            if len(alive) > k:
                slack = open_candidates[block][alive] * open_queries[block][q] * (1 + 1e-9)
                least = np.partition(scores - slack, len(alive) - k)[len(alive) - k]
                keep = scores + slack >= least
                alive, scores = alive[keep], scores[keep]
        order = np.lexsort((ids[alive], -scores))[:k]
        yield alive[order], scores[order].astype(np.int64)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_units(batches):
            ids, queried = (table.column(c).to_numpy() for c in ("id", "is_query"))
            vectors = table.column("vector").combine_chunks()
            for a, b in zip(offsets[:-1], offsets[1:]):
                rows = vectors.slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                asks, own = queried[a:b].astype(bool), ids[a:b]
                found = [(query, own[~asks][at], scores) for query, (at, scores) in zip(own[asks], best_in_block(rows[asks], own[asks], rows[~asks], own[~asks], k))]
                if found:
                    yield pa.record_batch(
                        [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found])), *(pa.array(np.concatenate([f[i] for f in found])) for i in (1, 2))],
                        ["query_id", "vec_id", "score"],
                    )

    return run


def most_similar(vectors: DataFrame, is_query: Column, k: int, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per query the ``k`` other vectors of highest score: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each component x counts as floor(``scale`` * x), and the score is the inner product
    of these integers; ties go to the smaller id. Components beyond 2^31 / sqrt(length)
    after scaling are held at that bound, since scores might not fit 64 bits otherwise. With
    fewer than ``k`` others all are returned. ``is_query`` selects the queries by
    the input's columns. Rows without an id, and vectors that are null, empty or
    hold null, NaN or infinite components, take no part. Of several vectors with one
    id the least counts. Only vectors of one length are compared.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.least(F.floor(F.sqrt(F.lit(2.0**62) / F.size("vector"))), F.lit(2**31 - 1)).cast("double")  # any two vectors' score fits 64 bits
    whole = F.transform("vector", lambda x: F.floor(F.greatest(-largest, F.least(largest, x.cast("double") * scale))).cast("int"))
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = stored(
        source.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
        .groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
        .select("id", whole.alias("vector"), "is_query"),
        "search-vectors",
    )
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, slabs = -(-n // CANDIDATES) or 1, -(-asked // QUERIES) or 1
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    kept = ["id", "vector", F.size("vector").alias("dims")]
    candidates = rows.select(*kept, F.lit(False).alias("is_query"), part(blocks).alias("block"), every(slabs).alias("slab"))
    queries = rows.filter("is_query").select(*kept, F.lit(True).alias("is_query"), part(slabs).alias("slab"), every(blocks).alias("block"))
    units = candidates.unionByName(queries).select("id", "vector", "is_query", F.xxhash64("block", "dims").alias("group"), F.col("slab").alias("unit"), F.lit(0).alias("tile"))
    found = by_unit(units).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings most similar to every fiftieth one."""
    return most_similar(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)
