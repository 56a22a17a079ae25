"""Near-duplicate vectors: pairs of one label at or above a cosine similarity.

Vectors meet through spherical-cap filters. A filter is a direction, and a
vector belongs to it when it lies in the cap around it, so close vectors share
most of their filters. The directions are all combinations of two random codes,
one for each half of the rotated vector: a vector finds every combination that
it exceeds from two short score lists, without scoring the combinations one by
one. Independent rotations make up for vectors that lie badly in one of
them. Candidates that share filters are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.match_groups import Clusters, by_unit, groups_by_shared_key, tile_pairs, whole_units
from reelflow.operators.components import connected_components
from reelflow.session import stored

#: Filters that a vector belongs to on average in each rotation; at a cosine of 0.98 two vectors share about half.
FILTERS_PER_VECTOR = 48
#: Of 64-dimensional pairs at 0.98, one rotation misses 3 in 100 among 2,000 vectors and 8 in 100 among five million.
ROTATIONS = 4
#: Vectors compared in one task at a time, in each of two tiles.
TILE_VECTORS = 4096
_ROWS = 256


def cap_height(dims: int, fraction: float) -> float:
    """The cosine beyond which a cap holds ``fraction`` of the unit sphere in ``dims`` dimensions."""
    heights = np.linspace(-1, 1, 200_001)
    density = (1 - heights**2) ** ((dims - 3) / 2)
    beyond = np.cumsum(density[::-1])[::-1] / density.sum()
    return float(heights[np.searchsorted(-beyond, -fraction)])


class CapFilters:
    """Decodes vectors of ``dims`` components to all filters they exceed, among ``code_size`` squared."""

    def __init__(self, dims: int, code_size: int, seed: int):
        self.dims, self.size = max(16, dims + dims % 2), code_size
        draw = np.random.default_rng(seed)
        self.rotation = np.linalg.qr(draw.normal(size=(self.dims, self.dims)))[0][:dims].astype(np.float32)
        codes = draw.normal(size=(2, self.dims // 2, code_size)).astype(np.float32)
        self.codes = codes / np.linalg.norm(codes, axis=1, keepdims=True)
        self.least = cap_height(self.dims, min(0.5, FILTERS_PER_VECTOR / code_size**2)) * 2**0.5

    def decode(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """The filters of each unit vector."""
        turned = vectors.astype(np.float32) @ self.rotation
        half = self.dims // 2
        for left, right in zip(turned[:, :half] @ self.codes[0], turned[:, half:] @ self.codes[1]):
            a = np.flatnonzero(left >= self.least - right.max())
            b = np.flatnonzero(right >= self.least - left.max())
            i, j = np.nonzero(left[a][:, None] + right[b] >= self.least)
            yield a[i] * self.size + b[j]


def _matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _filter_keys(code_size: int):
    filters: dict[tuple[int, int], CapFilters] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("dims").to_numpy()
            for dims in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == dims))
                for turn in range(ROTATIONS):
                    if (dims, turn) not in filters:
                        filters[dims, turn] = CapFilters(int(dims), code_size, seed=turn)
                    for start in range(0, rows.num_rows, _ROWS):
                        part = rows.slice(start, _ROWS)
                        vectors = _matrix(part.column("vector"))
                        found = list(filters[dims, turn].decode(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))
                        sizes = [len(f) for f in found]
                        own = [pa.array(np.repeat(part.column(c).to_numpy(), sizes)) for c in ("id", "kind")]
                        yield pa.record_batch([*own, pa.array(np.concatenate(found).astype(np.int64) * ROTATIONS + turn)], ["id", "kind", "filter"])

    return run


def _count_links(least: float):
    """Per unit: each vector's linked copies, then links that connect all that is connected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_units(batches):
            ids, tiles, across, copies = (table.column(c).to_numpy() for c in ("id", "tile", "across", "copies"))
            column = table.column("vector").combine_chunks()
            counts, links = np.zeros(len(ids), np.int64), []
            for a, b in zip(offsets[:-1], offsets[1:]):
                vectors = _matrix(column.slice(a, b - a))
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                clusters = Clusters(b - a)
                for start in range(0, b - a, _ROWS):
                    near = vectors[start : start + _ROWS] @ vectors.T >= least
                    rows = np.arange(len(near))
                    if across[a]:
                        near &= tiles[a + start + rows][:, None] != tiles[a:b]
                    near[rows, start + rows] = False
                    counts[a + start + rows] = near @ copies[a:b]
                    for row in np.flatnonzero(near.any(axis=1)):
                        clusters.join_all(start + row, np.flatnonzero(near[row]))
                links += [(ids[a + i], ids[a + j]) for i, j in clusters.links]
            one, other = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.record_batch([pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.array(counts)], ["a", "b", "n"])
            yield pa.record_batch([pa.array(one), pa.array(other), pa.nulls(len(one), pa.int64())], ["a", "b", "n"])

    return run


def linked_vectors(vectors: DataFrame, least: float, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Each row's ``id``, ``n_links`` to other rows, ``component`` and ``kept``.

    Rows of one label link when their vectors' cosine, in double precision, is at
    least ``least``. ``component`` is the smallest id reachable by links and
    ``kept`` is true for the row that has it. Equal vectors are compared once and
    counted as often as they occur. Rows without an id or label, and vectors that
    are null, empty, zero or hold null, NaN or infinite components, link with
    nothing, nor do vectors of different lengths. Other columns are not read.

    No pair below ``least`` is linked. A pair at the limit is missed when no
    filter holds both vectors, for cosines of 0.98 well under once in ten thousand
    in tables of up to five million vectors; the chance grows slowly with the table.
    """
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    distinct = stored(
        source.filter(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("dims", F.size("vector")).withColumn("kind", F.xxhash64("label", "dims")),
        "distinct-vectors",
    )
    code_size = max(1024, int(FILTERS_PER_VECTOR * (ROTATIONS * distinct.count()) ** 0.5))
    filters = distinct.select("id", "kind", "dims", "vector").mapInArrow(_filter_keys(code_size), "id long, kind long, filter long")
    groups = groups_by_shared_key(stored(filters.select("id", F.xxhash64("kind", "filter").alias("key")), "vector-filters"))
    members = groups.select("id", "group", F.lit(0).alias("band"), F.lit(1).alias("weight"))
    units = tile_pairs(members, TILE_VECTORS).join(distinct, "id")
    compared = stored(
        by_unit(units.withColumn("group", F.xxhash64("group", "kind"))).mapInArrow(_count_links(least), "a long, b long, n long"), "vector-links"
    )
    counts = compared.filter("b is null").groupBy("a").agg(F.sum("n").alias("others"))
    labels = connected_components(compared.filter("b is not null"))
    found = stored(
        distinct.join(counts, distinct.id == counts.a, "left").join(labels, "id", "left")
        .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")),
        "linked-vectors",
    )
    joined = source.withColumn("usable", usable).join(found.withColumn("usable", F.lit(True)), ["usable", "label", "vector"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label whose cosine is 0.98 or more, grouped, with the one to keep."""
    found = linked_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), 0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
