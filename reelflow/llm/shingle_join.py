"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

All documents are compared with all partners that they may have; no group of
candidates is cut short.

1. A document becomes its set of hashed shingles. Documents with equal sets are
   one from here on.
2. Two sets that reach the threshold have similar sizes and differ in at most d
   shingles, d following from the sizes. Each set is cut into more than d parts
   by ranges of the hash, so that at least one part is the same in both, and on
   average over a third of them: the parts' sums are the keys by which
   candidates meet. Large sets need only ``PARTS`` of their parts for that; a
   pair at the threshold then misses all of them once in 10^9.
3. Hashed bitmaps bound the overlap of two sets from above by counting bits. Sets
   that share a key are linked where the bound reaches the threshold, and linked
   sets form a group. Without this, passages that many documents quote would
   chain most of a large corpus into one group.
4. The texts of each group are compared in size-banded tiles, by bitmaps again and
   then by an exact intersection of their sorted arrays. Only these texts are moved.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.match_groups import Clusters, by_unit, links_by_shared_key, shared_keys, tile_pairs, whole_units
from reelflow.llm.text_arrays import mix, slices, words
from reelflow.operators.components import connected_components
from reelflow.operators.joins import rows_among
from reelflow.session import stored

#: Shingles compared in one task at a time, in each of two tiles.
TILE_SHINGLES = 1 << 20
#: Parts beyond those that can differ, so that equal parts without a shingle seldom matter.
SPARE_PARTS = 2
#: Parts that give keys, at most.
PARTS = 48
BITMAP_BITS = 1024
#: Sets of one key that are compared by their bitmaps; where a key has more, all of them form one group.
COMPARED = 1 << 14


def shingle_sets(column: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row; a text of fewer words is one shingle."""
    weights = mix(np.arange(1, n_words + 1, dtype=np.uint64))
    for _, data, bounds in slices(column):
        hashes, rows = words(data, bounds)
        full = max(0, len(hashes) - n_words + 1)
        runs = np.zeros(full, np.uint64)
        for i, weight in enumerate(weights):
            runs += hashes[i : i + full] * weight
        runs = mix(runs)
        for start, end in zip(rows[:-1], rows[1:]):
            if end - start >= n_words:
                yield np.unique(runs[start : end - n_words + 1])
            elif end > start:
                yield mix((hashes[start:end] * weights[: end - start]).sum(keepdims=True) + np.uint64(end - start))
            else:
                yield runs[:0]


class SizeBands:
    """Set sizes in bands such that sets at the threshold lie in one band or in neighbouring ones."""

    def __init__(self, percent: int):
        self.percent, self.starts, self._cuts = percent, [1], {}
        while self.starts[-1] < 1 << 40:
            self.starts.append(self.starts[-1] * 100 // percent + 1)

    def band(self, size: int) -> int:
        return bisect_right(self.starts, size) - 1

    def cuts(self, band: int) -> np.ndarray | None:
        """Hash values that part a set for pairs whose smaller one is in ``band``; None if only equal sets match."""
        if band not in self._cuts:
            small = self.starts[band + 1] - 1
            differ = (small + small * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)
            parts = differ + 1 + SPARE_PARTS
            self._cuts[band] = np.array([i * 2**64 // parts for i in range(1, min(parts, PARTS + 1))], np.uint64) if differ else None
        return self._cuts[band]

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Keys by which two different sets at the threshold meet.

        At least ``SPARE_PARTS`` + 1 of all parts of such sets are equal. Parts without
        a shingle are equal in many unrelated sets too. Two sets that agree in no
        other part agree in more of them than there are spare parts, so these give
        keys only together, for each choice of that many.
        """
        own = self.band(len(shingles))
        sums = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(1))))
        found = []
        for band in range(max(0, own - 1), own + 1):
            if (cuts := self.cuts(band)) is not None:
                last = [len(shingles)] if len(cuts) < PARTS else []
                ends = np.concatenate(([0], np.searchsorted(shingles, cuts), last)).astype(np.int64)
                part = np.arange(len(ends) - 1, dtype=np.uint64) + np.uint64(band << 32)
                keys = mix(np.diff(sums[ends]) + mix(part))
                filled = np.diff(ends) > 0
                found.append(keys[filled])
                if last:
                    together = np.array(list(combinations(keys[~filled], SPARE_PARTS + 1)), np.uint64).reshape(-1, SPARE_PARTS + 1)
                    found.append(mix(together.sum(axis=1, dtype=np.uint64)))
        return np.concatenate(found) if found else sums[:0]


def _describe(n_words: int, percent: int):
    bands = SizeBands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys, maps = [], [], [], []
            for shingles in shingle_sets(batch.column(1), n_words):
                sizes.append(len(shingles))
                prints.append((mix(shingles).sum(), mix(~shingles).sum()))
                keys.append(bands.keys(shingles) if len(shingles) else shingles)
                maps.append(_bitmaps([shingles]).tobytes())
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate([*keys, np.zeros(0, np.uint64)]).astype(np.uint64)
            first, second = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64).T
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first), pa.array(second),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64))), pa.array(maps, pa.binary())],
                ["id", "n", "print_a", "print_b", "keys", "bitmap"],
            )

    return run


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    bits = np.zeros((len(sets), BITMAP_BITS), bool)
    for i, shingles in enumerate(sets):
        bits[i, shingles % np.uint64(BITMAP_BITS)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _may_match(size: np.ndarray, bitmap: np.ndarray, sizes: np.ndarray, bitmaps: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets may reach the threshold with others, by the most shingles that their bitmaps let them share."""
    lost = np.bitwise_count(bitmap & ~bitmaps).sum(axis=1, dtype=np.int64)
    gained = np.bitwise_count(bitmaps & ~bitmap).sum(axis=1, dtype=np.int64)
    most = np.minimum(size - lost, sizes - gained)
    return 100 * most >= percent * (size + sizes - most)


def _link_alike(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that connect all sets of a key which may match, directly or through others; rows come in order of size."""
        for table, offsets in whole_units(batches):
            ids, sizes = (table.column(c).to_numpy() for c in ("id", "tile"))
            maps = np.frombuffer(b"".join(table.column("bitmap").to_pylist()), np.uint64).reshape(len(ids), -1)
            next_too = _may_match(sizes[:-1], maps[:-1], sizes[1:], maps[1:], percent)
            next_too[offsets[1:-1] - 1] = False
            links = [(i, i + 1) for i in np.flatnonzero(next_too)]
            for start, end in zip(offsets[:-1], offsets[1:]):
                if end - start > 2 and not next_too[start : end - 1].all():
                    clusters, own, bits = Clusters(end - start), sizes[start:end], maps[start:end]
                    clusters.root[1:][next_too[start : end - 1]] = 0
                    clusters.root = np.maximum.accumulate(clusters.root)
                    for i, last in enumerate(np.searchsorted(own, own * 100 // percent, "right")):
                        rest = np.flatnonzero(clusters.root[i + 1 : last] != clusters.root[i]) + i + 1
                        clusters.join_all(i, rest[_may_match(own[i], bits[i], own[rest], bits[rest], percent)])
                    links += [(start + i, start + j) for i, j in clusters.links]
            a, b = ids[np.array(links, np.int64).reshape(-1, 2).T]
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _groups(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sets that share keys and may match, directly or through others: ``id`` and ``group``."""
    shared = shared_keys(keys)
    frequent = shared.groupBy("key").count().filter(F.col("count") > COMPARED)
    rows = shared.join(frequent, "key", "left_anti").join(sets.select(F.col("print_a").alias("id"), F.col("n").alias("tile"), "bitmap"), "id")
    alike = by_unit(rows.withColumnRenamed("key", "group").withColumn("unit", F.lit(0))).mapInArrow(_link_alike(percent), "a long, b long")
    links = alike.unionByName(links_by_shared_key(shared.join(frequent, "key", "left_semi")))
    return connected_components(links).withColumnRenamed("component", "group")


def _compare(sets: list[np.ndarray], tiles: np.ndarray, across: bool, percent: int) -> list[tuple[int, int]]:
    """Pairs of positions at the threshold, enough of them to connect all that any such pair connects."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, tiles = [sets[i] for i in order], tiles[order]
    sizes, maps, clusters = np.array([len(s) for s in sets]), _bitmaps(sets), Clusters(len(sets))
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i, end in enumerate(ends):
        rest = slice(i + 1, end)
        may = _may_match(sizes[i], maps[i], sizes[rest], maps[rest], percent) & (clusters.root[rest] != clusters.root[i])
        if across:
            may &= tiles[rest] != tiles[i]
        for j in np.flatnonzero(may) + i + 1:
            if clusters.root[i] != clusters.root[j]:
                at = np.searchsorted(sets[j], sets[i])
                shared = int((sets[j][np.minimum(at, len(sets[j]) - 1)] == sets[i]).sum())
                if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                    clusters.join(i, j)
    return [(order[i], order[j]) for i, j in clusters.links]


def _verify(n_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_units(batches):
            ids, tiles, across = (table.column(c).to_numpy() for c in ("id", "tile", "across"))
            sets = list(shingle_sets(table.column("text").combine_chunks(), n_words))
            links = [(ids[a + i], ids[a + j]) for a, b in zip(offsets[:-1], offsets[1:]) for i, j in _compare(sets[a:b], tiles[a:b], across[a], percent)]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_words: int = 5, percent: int = 80) -> DataFrame:
    """Each row's ``id``, its number of distinct shingles ``n`` and its ``component``.

    Two documents are linked when their shingles' intersection is at least
    ``percent`` percent of their union. ``component`` is the smallest id reachable
    by links, the document's own included. A null or blank text has no shingles
    and links with nothing; so does a row without an id, whose component is null.
    Rows that repeat an id are compared each for itself. Other columns are not read.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(
        source.mapInArrow(_describe(n_words, percent), "id long, n long, print_a long, print_b long, keys array<long>, bitmap binary"), "shingle-keys"
    )
    same = ["n", "print_a", "print_b"]
    filled = described.filter("n > 0 and id is not null")
    keys = filled.select(F.col("print_a").alias("id"), F.explode("keys").alias("key"))  # equal sets are one here
    sets = stored(filled.groupBy(*same).agg(F.min("id").alias("first_id"), F.first("bitmap").alias("bitmap")), "distinct-sets")

    groups = _groups(keys, sets, percent)
    bands = SizeBands(percent).starts[1:]
    band = F.size(F.filter(F.array(*[F.lit(x).cast("long") for x in bands if x < 1 << 31]), lambda x: x <= F.col("n")))
    members = groups.join(sets, groups.id == sets.print_a).select(F.col("first_id").alias("id"), "group", band.alias("band"), F.col("n").alias("weight"))
    units = stored(tile_pairs(members, TILE_SHINGLES), "group-units")
    links = by_unit(units.join(rows_among(source, units, "id"), "id")).mapInArrow(_verify(n_words, percent), "a long, b long")
    found = connected_components(links).withColumnRenamed("id", "first_id")
    labels = stored(sets.join(found, "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component")), "set-components")
    on = [described[c] == labels[c] for c in same]
    return described.join(labels, on, "left").select(
        "id", described.n, F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")
    )


def shingle_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by nine tenths or more."""
    found = near_duplicate_components(spark.read.parquet(f"{root}/documents.parquet"), n_words=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
